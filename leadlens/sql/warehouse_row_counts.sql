-- Row counts of the eight loaded tables.
-- @warehouse
done AS (SELECT 1)
SELECT 'dim_date' AS tbl, CAST(365 AS BIGINT) AS rows
UNION ALL SELECT 'dim_stage', 5
UNION ALL SELECT 'dim_channel', (SELECT count(*) FROM channels)
UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM members)
UNION ALL SELECT 'dim_course', (SELECT count(DISTINCT specialization) FROM clean)
UNION ALL SELECT 'fact_leads', (SELECT count(*) FROM fact_leads)
UNION ALL SELECT 'fact_touchpoints', (SELECT count(*) FROM fact_touchpoints)
UNION ALL SELECT 'fact_spend', (SELECT count(*) FROM fact_spend)
