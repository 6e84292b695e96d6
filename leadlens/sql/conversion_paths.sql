-- Channel sequences of converted leads with enrollments and revenue.
-- @warehouse
paths AS (
  SELECT l.prospect_id, string_agg(t.channel_name, ' > ' ORDER BY t.touch_seq) AS path, count(*) AS touches, max(l.commission_inr) AS commission
  FROM fact_leads l JOIN fact_touchpoints t ON t.prospect_id = l.prospect_id
  WHERE l.converted_flag = 1 GROUP BY l.prospect_id
)
SELECT path, touches, count(*) AS enrollments, CAST(sum(commission) AS DECIMAL(18,2)) AS revenue_inr
FROM paths GROUP BY path, touches ORDER BY enrollments DESC, path
