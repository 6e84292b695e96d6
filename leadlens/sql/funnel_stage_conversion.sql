-- Five-stage funnel per source channel and specialization over loaded leads.
-- @warehouse
counts AS (
  SELECT channel_name, specialization,
    count(*) FILTER (WHERE max_stage_key >= 1) AS s1, count(*) FILTER (WHERE max_stage_key >= 2) AS s2,
    count(*) FILTER (WHERE max_stage_key >= 3) AS s3, count(*) FILTER (WHERE max_stage_key >= 4) AS s4,
    count(*) FILTER (WHERE max_stage_key >= 5) AS s5
  FROM fact_leads GROUP BY channel_name, specialization
)
SELECT k.channel_name, c.channel_group, k.specialization,
  s1 AS stage_1_captured, s2 AS stage_2_contacted, CASE WHEN s1 > 0 THEN CAST((2 * s2 * 100 * 100 + s1) // (2 * s1) AS DOUBLE) / 100 END AS pct_captured_to_contacted,
  s3 AS stage_3_qualified, CASE WHEN s2 > 0 THEN CAST((2 * s3 * 100 * 100 + s2) // (2 * s2) AS DOUBLE) / 100 END AS pct_contacted_to_qualified,
  s4 AS stage_4_applied, CASE WHEN s3 > 0 THEN CAST((2 * s4 * 100 * 100 + s3) // (2 * s3) AS DOUBLE) / 100 END AS pct_qualified_to_applied,
  s5 AS stage_5_enrolled, CASE WHEN s4 > 0 THEN CAST((2 * s5 * 100 * 100 + s4) // (2 * s4) AS DOUBLE) / 100 END AS pct_applied_to_enrolled,
  CASE WHEN s1 > 0 THEN CAST((2 * s5 * 100 * 100 + s1) // (2 * s1) AS DOUBLE) / 100 END AS overall_conversion_rate
FROM counts k LEFT JOIN channels c ON c.channel_name = k.channel_name
