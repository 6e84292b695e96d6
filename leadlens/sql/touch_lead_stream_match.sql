-- Touches matched to the leads created 0 to 30 days later; rows landing over 90 days late match nothing.
-- @warehouse
touched AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prospect_id, touch_seq, touch_date ORDER BY ingested_at, utm_source NULLS FIRST, utm_campaign NULLS FIRST, utm_medium NULLS FIRST) AS rn
    FROM touchpoints)
  WHERE rn = 1 AND regexp_full_match(touch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
t AS (SELECT prospect_id, touch_seq, utm_source, CAST(try_strptime(touch_date, '%Y-%m-%d') AS DATE) AS touch_date, CAST(ingested_at AS DATE) AS landed FROM touched),
l AS (
  SELECT DISTINCT prospect_id, CAST(try_strptime(lead_created_date, '%Y-%m-%d') AS DATE) AS lead_created_date
  FROM crm_lead_timeline
  WHERE regexp_full_match(lead_created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND date_diff('day', CAST(try_strptime(lead_created_date, '%Y-%m-%d') AS DATE), CAST(ingested_at AS DATE)) <= 90
)
SELECT t.prospect_id, t.touch_seq, t.touch_date, l.lead_created_date, coalesce(r.channel_name, o.o_name) AS channel_name,
  date_diff('day', t.touch_date, l.lead_created_date) AS days_before_lead
FROM t JOIN l ON l.prospect_id = t.prospect_id AND date_diff('day', t.touch_date, l.lead_created_date) BETWEEN 0 AND 30
LEFT JOIN rules r ON lower(regexp_replace(t.utm_source, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = r.key CROSS JOIN other o
WHERE date_diff('day', t.touch_date, t.landed) <= 90
