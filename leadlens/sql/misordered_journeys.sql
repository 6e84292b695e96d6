-- Leads whose sequence-1 touch is later than their earliest touch (staged touches).
-- @warehouse
staged_fact_touches AS (
  SELECT p.* FROM prepared_touches p WHERE p.prospect_id IN (SELECT prospect_id FROM staged_leads)
    AND p.touch_date_key IS NOT NULL
),
per AS (
  SELECT prospect_id, min(CASE WHEN touch_seq = 1 THEN touch_date_key END) AS first_touch_date_key,
    min(touch_date_key) AS earliest_date_key
  FROM staged_fact_touches GROUP BY prospect_id
)
SELECT * FROM per WHERE first_touch_date_key > earliest_date_key
