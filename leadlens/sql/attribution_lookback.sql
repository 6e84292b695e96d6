-- Attributed sums over touches of the 30 days before each lead's creation.
-- @warehouse
near AS (
  SELECT t.* FROM fact_touchpoints t JOIN fact_leads l ON l.prospect_id = t.prospect_id
  WHERE date_diff('day', make_date((t.touch_date_key // 10000)::INT, (t.touch_date_key // 100 % 100)::INT, (t.touch_date_key % 100)::INT), make_date((l.created_date_key // 10000)::INT, (l.created_date_key // 100 % 100)::INT, (l.created_date_key % 100)::INT)) BETWEEN 0 AND 30
),
meta AS (
  SELECT prospect_id, count(*) AS n, min(touch_seq) AS first_seq, max(touch_seq) AS last_seq
  FROM near GROUP BY prospect_id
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
  FROM near t JOIN meta m ON m.prospect_id = t.prospect_id
  JOIN fact_leads l ON l.prospect_id = t.prospect_id
)
SELECT channel_name, 'ft' AS model, sum(w_ft) AS attributed_leads, sum(w_ft * converted_flag) AS attributed_enrollments, sum(w_ft * commission) AS attributed_revenue FROM weights GROUP BY channel_name
UNION ALL
SELECT channel_name, 'lt' AS model, sum(w_lt) AS attributed_leads, sum(w_lt * converted_flag) AS attributed_enrollments, sum(w_lt * commission) AS attributed_revenue FROM weights GROUP BY channel_name
UNION ALL
SELECT channel_name, 'lin' AS model, sum(w_lin) AS attributed_leads, sum(w_lin * converted_flag) AS attributed_enrollments, sum(w_lin * commission) AS attributed_revenue FROM weights GROUP BY channel_name
UNION ALL
SELECT channel_name, 'pb' AS model, sum(w_pb) AS attributed_leads, sum(w_pb * converted_flag) AS attributed_enrollments, sum(w_pb * commission) AS attributed_revenue FROM weights GROUP BY channel_name
