"""leadlens: marketing funnel, multi-touch attribution and lead scoring on Spark.

The library cleans raw lead, touch and ad-spend extracts, loads them into a
validated star schema, and builds the reports a marketing team reads: daily
channel KPIs, a five-stage funnel, weekly cohorts, four attribution models and
conversion-propensity scores with decile lift.  Every step is a function from
DataFrames to DataFrames, so Catalyst plans each report as one query.
"""

__version__ = "0.1.0"
