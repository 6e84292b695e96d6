-- Loaded touches with the funnel stage their lead was in on that day.
-- @warehouse
moves AS (
  SELECT DISTINCT l.prospect_id, l.channel_name, make_date((l.created_date_key // 10000)::INT, (l.created_date_key // 100 % 100)::INT, (l.created_date_key % 100)::INT) AS created, h.stage_reached AS stage_key,
    CAST(try_strptime(h.reached_date, '%Y-%m-%d') AS DATE) AS moved
  FROM crm_stage_history h JOIN fact_leads l ON l.prospect_id = h.prospect_id
  WHERE h.stage_reached BETWEEN 2 AND 5 AND regexp_full_match(h.reached_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
daily AS (
  SELECT prospect_id, moved, max(stage_key) AS stage_key FROM (
    SELECT prospect_id, moved, stage_key FROM moves WHERE moved >= created
    UNION ALL SELECT prospect_id, make_date((created_date_key // 10000)::INT, (created_date_key // 100 % 100)::INT, (created_date_key % 100)::INT), 1 FROM fact_leads
  ) GROUP BY prospect_id, moved
)
SELECT t.prospect_id, t.touch_seq, t.touch_date_key, t.channel_name, d.stage_key, d.moved AS stage_since
FROM (SELECT *, make_date((touch_date_key // 10000)::INT, (touch_date_key // 100 % 100)::INT, (touch_date_key % 100)::INT) AS touched FROM fact_touchpoints) t
ASOF LEFT JOIN daily d ON d.prospect_id = t.prospect_id AND d.moved <= t.touched
