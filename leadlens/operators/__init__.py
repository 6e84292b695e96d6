"""DataFrame-to-DataFrame operators: cleaning, warehouse build, quality checks,
reports, attribution, journey preparation and lead scoring."""
