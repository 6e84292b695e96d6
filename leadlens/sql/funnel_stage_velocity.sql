-- Days from creation to each funnel stage per source channel.
-- @warehouse
moves AS (
  SELECT DISTINCT l.prospect_id, l.channel_name, make_date((l.created_date_key // 10000)::INT, (l.created_date_key // 100 % 100)::INT, (l.created_date_key % 100)::INT) AS created, h.stage_reached AS stage_key,
    CAST(try_strptime(h.reached_date, '%Y-%m-%d') AS DATE) AS moved
  FROM crm_stage_history h JOIN fact_leads l ON l.prospect_id = h.prospect_id
  WHERE h.stage_reached BETWEEN 2 AND 5 AND regexp_full_match(h.reached_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
stages(stage_key, stage_name) AS (VALUES (2, 'Contacted'), (3, 'Qualified'), (4, 'Applied'), (5, 'Enrolled')),
reached AS (
  SELECT channel_name, prospect_id, stage_key, date_diff('day', min(created), min(moved)) AS days
  FROM moves WHERE moved >= created GROUP BY channel_name, prospect_id, stage_key
),
sizes AS (SELECT channel_name, count(*) AS leads FROM fact_leads GROUP BY channel_name)
SELECT s.channel_name, g.stage_key, g.stage_name, any_value(s.leads) AS leads, count(r.days) AS reached_leads,
  CASE WHEN count(r.days) > 0 THEN (20 * sum(r.days)::BIGINT + count(r.days)) // (2 * count(r.days)) / 10 END AS avg_days,
  median(r.days) AS median_days,
  count(*) FILTER (r.days <= 30) AS within_30d, count(*) FILTER (r.days <= 60) AS within_60d, count(*) FILTER (r.days <= 90) AS within_90d
FROM sizes s CROSS JOIN stages g LEFT JOIN reached r ON r.channel_name = s.channel_name AND r.stage_key = g.stage_key
GROUP BY s.channel_name, g.stage_key, g.stage_name
