-- Leads, enrollments and conversion rate per source channel and paid flag.
-- @warehouse
sums AS (
  SELECT l.channel_name, c.is_paid, count(*) AS leads, CAST(sum(l.converted_flag) AS BIGINT) AS enrollments
  FROM fact_leads l JOIN channels c ON c.channel_name = l.channel_name GROUP BY l.channel_name, c.is_paid
)
SELECT channel_name, is_paid, leads, enrollments, CASE WHEN leads > 0 THEN CAST((2 * enrollments * 100 * 10 + leads) // (2 * leads) AS DOUBLE) / 10 END AS conv_rate_pct FROM sums
