-- Daily spend, leads, enrollments and revenue per channel with CPL, CAC and ROAS.
-- @warehouse
sp AS (
  SELECT s.date_key, m.channel_name, sum(s.impressions) AS impressions, sum(s.clicks) AS clicks,
    CAST(round(sum(s.spend_inr) * 100) AS HUGEINT) AS sc
  FROM fact_spend s JOIN members m ON m.campaign_id = s.campaign_id GROUP BY s.date_key, m.channel_name
),
ld AS (
  SELECT created_date_key AS date_key, channel_name, count(*) AS leads, sum(converted_flag) AS enr,
    CAST(round(sum(coalesce(commission_inr, 0)) * 100) AS HUGEINT) AS rc
  FROM fact_leads GROUP BY created_date_key, channel_name
),
both_sides AS (
  SELECT coalesce(sp.date_key, ld.date_key) AS date_key, coalesce(sp.channel_name, ld.channel_name) AS channel_name,
    coalesce(sp.impressions, 0) AS impressions, coalesce(sp.clicks, 0) AS clicks, coalesce(sp.sc, 0) AS sc,
    coalesce(ld.leads, 0) AS leads, coalesce(ld.enr, 0) AS enr, coalesce(ld.rc, 0) AS rc
  FROM sp FULL OUTER JOIN ld ON sp.date_key = ld.date_key AND sp.channel_name = ld.channel_name
)
SELECT b.date_key, d AS full_date, CAST(date_trunc('week', d) AS DATE) AS week_start_date,
  CAST(date_trunc('month', d) AS DATE) AS month_start_date, b.channel_name, c.channel_group, c.is_paid,
  CAST(b.impressions AS BIGINT) AS impressions, CAST(b.clicks AS BIGINT) AS clicks,
  CAST(b.sc AS DECIMAL(18,0)) / 100 AS spend_inr, CAST(b.leads AS BIGINT) AS leads_generated,
  CAST(b.enr AS BIGINT) AS enrollments, CAST(b.rc AS DECIMAL(18,0)) / 100 AS revenue_inr,
  CASE WHEN b.leads > 0 THEN CAST((2 * b.sc + b.leads) // (2 * b.leads) AS DOUBLE) / 100 END AS cpl_inr,
  CASE WHEN b.enr > 0 THEN CAST((2 * b.sc + b.enr) // (2 * b.enr) AS DOUBLE) / 100 END AS cac_inr,
  CASE WHEN b.sc > 0 THEN CAST((2 * b.rc * 10000 + b.sc) // (2 * b.sc) AS DOUBLE) / 10000 END AS roas
FROM (SELECT *, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS d FROM both_sides) b
LEFT JOIN channels c ON c.channel_name = b.channel_name
