-- Per touched channel: spend and, per attribution model, enrollments,
-- revenue, acquisition cost and return on ad spend.
-- @warehouse
meta AS (
  SELECT prospect_id, count(*) AS n, min(touch_seq) AS first_seq, max(touch_seq) AS last_seq
  FROM fact_touchpoints GROUP BY prospect_id
),
weights AS (
  SELECT t.channel_name, l.converted_flag, coalesce(l.commission_inr, 0) AS commission,
    CAST(CASE WHEN t.touch_seq = m.first_seq THEN 1 ELSE 0 END AS DECIMAL(7,6)) AS w_ft,
    CAST(CASE WHEN t.touch_seq = m.last_seq THEN 1 ELSE 0 END AS DECIMAL(7,6)) AS w_lt,
    CAST(CAST((2000000 + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(7,6)) AS w_lin,
    CAST(CASE WHEN m.n = 1 THEN 1
              WHEN m.n = 2 THEN 0.5
              WHEN t.touch_seq = m.first_seq OR t.touch_seq = m.last_seq THEN 0.4
              ELSE CAST((400000 + (m.n - 2)) // (2 * (m.n - 2)) AS DECIMAL(18,0)) * 0.000001 END AS DECIMAL(7,6)) AS w_pb
  FROM fact_touchpoints t JOIN meta m ON m.prospect_id = t.prospect_id
  JOIN fact_leads l ON l.prospect_id = t.prospect_id
),
totals AS (
  SELECT channel_name,
    sum(w_ft * converted_flag) AS ft_e, sum(w_ft * commission) AS ft_r,
    sum(w_lt * converted_flag) AS lt_e, sum(w_lt * commission) AS lt_r,
    sum(w_lin * converted_flag) AS lin_e, sum(w_lin * commission) AS lin_r,
    sum(w_pb * converted_flag) AS pb_e, sum(w_pb * commission) AS pb_r
  FROM weights GROUP BY channel_name
),
spend AS (
  SELECT m.channel_name, sum(s.spend_inr) AS total_spend
  FROM fact_spend s JOIN members m ON m.campaign_id = s.campaign_id GROUP BY m.channel_name
),
scaled AS (
  SELECT t.channel_name, c.channel_group, c.is_paid, s.total_spend,
    CAST(round(s.total_spend * 100) AS HUGEINT) AS sc,
    CAST(round(t.ft_e * 1000000) AS HUGEINT) AS ft_e6, CAST(round(t.ft_r * 100000000) AS HUGEINT) AS ft_r8,
    CAST(round(t.lt_e * 1000000) AS HUGEINT) AS lt_e6, CAST(round(t.lt_r * 100000000) AS HUGEINT) AS lt_r8,
    CAST(round(t.lin_e * 1000000) AS HUGEINT) AS lin_e6, CAST(round(t.lin_r * 100000000) AS HUGEINT) AS lin_r8,
    CAST(round(t.pb_e * 1000000) AS HUGEINT) AS pb_e6, CAST(round(t.pb_r * 100000000) AS HUGEINT) AS pb_r8
  FROM totals t LEFT JOIN spend s ON s.channel_name = t.channel_name
  LEFT JOIN channels c ON c.channel_name = t.channel_name
)
SELECT channel_name, channel_group, is_paid,
  CAST(coalesce(total_spend, 0) AS DECIMAL(18,2)) AS total_spend_inr,
  CAST((2 * ft_e6 + 10000) // 20000 AS DECIMAL(18,0)) / 100 AS ft_enrollments,
  CAST((2 * ft_r8 + 1000000) // 2000000 AS DECIMAL(18,0)) / 100 AS ft_revenue,
  CASE WHEN sc IS NOT NULL AND ft_e6 <> 0 THEN CAST((2 * sc * 1000000 + ft_e6) // (2 * ft_e6) AS DOUBLE) / 100 END AS ft_cac,
  CASE WHEN sc > 0 THEN CAST((2 * ft_r8 * 1000 + sc * 1000000) // (2 * sc * 1000000) AS DOUBLE) / 1000 END AS ft_roas,
  CAST((2 * lt_e6 + 10000) // 20000 AS DECIMAL(18,0)) / 100 AS lt_enrollments,
  CAST((2 * lt_r8 + 1000000) // 2000000 AS DECIMAL(18,0)) / 100 AS lt_revenue,
  CASE WHEN sc IS NOT NULL AND lt_e6 <> 0 THEN CAST((2 * sc * 1000000 + lt_e6) // (2 * lt_e6) AS DOUBLE) / 100 END AS lt_cac,
  CASE WHEN sc > 0 THEN CAST((2 * lt_r8 * 1000 + sc * 1000000) // (2 * sc * 1000000) AS DOUBLE) / 1000 END AS lt_roas,
  CAST((2 * lin_e6 + 10000) // 20000 AS DECIMAL(18,0)) / 100 AS lin_enrollments,
  CAST((2 * lin_r8 + 1000000) // 2000000 AS DECIMAL(18,0)) / 100 AS lin_revenue,
  CASE WHEN sc IS NOT NULL AND lin_e6 <> 0 THEN CAST((2 * sc * 1000000 + lin_e6) // (2 * lin_e6) AS DOUBLE) / 100 END AS lin_cac,
  CASE WHEN sc > 0 THEN CAST((2 * lin_r8 * 1000 + sc * 1000000) // (2 * sc * 1000000) AS DOUBLE) / 1000 END AS lin_roas,
  CAST((2 * pb_e6 + 10000) // 20000 AS DECIMAL(18,0)) / 100 AS pb_enrollments,
  CAST((2 * pb_r8 + 1000000) // 2000000 AS DECIMAL(18,0)) / 100 AS pb_revenue,
  CASE WHEN sc IS NOT NULL AND pb_e6 <> 0 THEN CAST((2 * sc * 1000000 + pb_e6) // (2 * pb_e6) AS DOUBLE) / 100 END AS pb_cac,
  CASE WHEN sc > 0 THEN CAST((2 * pb_r8 * 1000 + sc * 1000000) // (2 * sc * 1000000) AS DOUBLE) / 1000 END AS pb_roas
FROM scaled
ORDER BY total_spend_inr DESC, lt_r8 DESC, channel_name
