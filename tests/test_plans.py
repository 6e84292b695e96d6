"""Plan checks: no Python UDFs, filters reach the scan, no lead-wide windows."""

from __future__ import annotations

from leadlens.plans import reports, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_udf(spark, small_dir):
    for fn in (reports.channel_attribution_comparison, reports.daily_channel_kpis,
               reports.sequence_touches, scoring.score_deciles):
        text = _plan(fn(spark, small_dir))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_attribution_has_no_window_over_leads(spark, small_dir):
    text = _plan(reports.touchpoint_weights(spark, small_dir))
    assert "Window [" not in text or "prospect_id" not in text.split("Window [")[1].split("\n")[0]


def test_scan_prunes_columns(spark, small_dir):
    text = _plan(reports.channel_spend(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "ad_spend_daily" in line]
    assert scan and "platform" not in scan[0].split("ReadSchema")[1]
