-- Shared CTEs: the loaded warehouse rebuilt from the raw extracts.
-- Calendar: 2026-01-01 .. 2026-12-31 (date keys 20260101 .. 20261231).
WITH rules AS (
  SELECT key, channel_name, channel_group, is_paid, utm_medium FROM (
    SELECT lower(regexp_replace(source_raw, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS key, channel_name, channel_group, is_paid, utm_medium,
           row_number() OVER (PARTITION BY lower(regexp_replace(source_raw, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) ORDER BY line_no) AS rn
    FROM channel_mapping) WHERE rn = 1
),
other AS (SELECT channel_name AS o_name, channel_group AS o_group, is_paid AS o_paid, utm_medium AS o_medium FROM rules WHERE key = 'other'),
channels AS (
  SELECT channel_name, channel_group, is_paid FROM (
    SELECT channel_name, channel_group, is_paid, row_number() OVER (PARTITION BY channel_name ORDER BY line_no) AS rn
    FROM channel_mapping) WHERE rn = 1
),
members AS (
  SELECT campaign_id, platform AS channel_name FROM campaign_master
  UNION ALL SELECT '(unmapped)', 'Other' UNION ALL SELECT '(none)', 'Other'
),
crm1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY prospect_id ORDER BY ingested_at, max_stage_reached,
      lead_number NULLS FIRST, lead_created_date NULLS FIRST, utm_source NULLS FIRST, utm_medium NULLS FIRST,
      utm_campaign NULLS FIRST, enrollment_date NULLS FIRST, commission_inr NULLS FIRST) AS rn
    FROM crm_lead_timeline) WHERE rn = 1
),
clean AS (
  SELECT c.prospect_id, c.lead_number,
    (CASE WHEN regexp_full_match(c.lead_created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.lead_created_date, '%Y-%m-%d') AS DATE) END) AS created_date,
    coalesce(r.channel_name, o.o_name) AS channel_name,
    coalesce(r.is_paid, o.o_paid) AS is_paid,
    (CASE WHEN regexp_replace(c.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') IS NULL OR regexp_replace(c.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') = '' THEN '(unmapped)' ELSE regexp_replace(c.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') END) AS campaign_id,
    c.max_stage_reached,
    (CASE WHEN regexp_full_match(c.enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.enrollment_date, '%Y-%m-%d') AS DATE) END) AS enrollment_date,
    c.commission_inr,
    CASE WHEN regexp_replace(l.specialization, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') IS NULL OR regexp_replace(l.specialization, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') IN ('', 'nan', 'Select')
         THEN 'Unspecified' ELSE regexp_replace(l.specialization, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') END AS specialization,
    l.lead_origin, l.what_is_your_current_occupation AS current_occupation, l.city, l.total_visits,
    coalesce(l.total_time_spent_on_website, 0) AS time_on_site_sec, l.page_views_per_visit, l.last_activity
  FROM crm1 c
  LEFT JOIN rules r ON lower(regexp_replace(c.utm_source, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = r.key
  CROSS JOIN other o
  LEFT JOIN leads_raw l ON l.prospect_id = c.prospect_id
),
staged_leads AS (
  SELECT prospect_id, lead_number, (year(created_date) * 10000 + month(created_date) * 100 + day(created_date)) AS created_date_key, channel_name,
    CASE WHEN campaign_id IN (SELECT campaign_id FROM members) THEN campaign_id END AS campaign_id,
    specialization, lead_origin, current_occupation, city, total_visits, time_on_site_sec,
    page_views_per_visit, last_activity, max_stage_reached AS max_stage_key,
    CASE WHEN max_stage_reached = 5 THEN 1 ELSE 0 END AS converted_flag,
    (year(enrollment_date) * 10000 + month(enrollment_date) * 100 + day(enrollment_date)) AS enrollment_date_key, commission_inr
  FROM clean
),
lead_verdict AS (
  SELECT *, (
    created_date_key IS NULL
    OR created_date_key NOT BETWEEN 20260101 AND 20261231
    OR (enrollment_date_key IS NOT NULL AND enrollment_date_key NOT BETWEEN 20260101 AND 20261231)
    OR max_stage_key NOT BETWEEN 1 AND 5
    OR CASE WHEN max_stage_key = 5 THEN NOT (enrollment_date_key IS NOT NULL AND commission_inr IS NOT NULL)
            ELSE (enrollment_date_key IS NOT NULL OR commission_inr IS NOT NULL) END
  ) AS bad FROM staged_leads
),
fact_leads AS (SELECT * EXCLUDE (bad) FROM lead_verdict WHERE NOT bad),
touch1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY prospect_id, touch_seq ORDER BY ingested_at,
      utm_source NULLS FIRST, utm_campaign NULLS FIRST, touch_date NULLS FIRST, utm_medium NULLS FIRST) AS rn
    FROM touchpoints) WHERE rn = 1
),
prepared_touches AS (
  SELECT t.prospect_id, t.touch_seq, (year((CASE WHEN regexp_full_match(t.touch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t.touch_date, '%Y-%m-%d') AS DATE) END)) * 10000 + month((CASE WHEN regexp_full_match(t.touch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t.touch_date, '%Y-%m-%d') AS DATE) END)) * 100 + day((CASE WHEN regexp_full_match(t.touch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t.touch_date, '%Y-%m-%d') AS DATE) END))) AS touch_date_key,
    coalesce(r.channel_name, o.o_name) AS channel_name,
    CASE WHEN (CASE WHEN regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') IS NULL OR regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') = '' THEN '(unmapped)' ELSE regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') END) IN (SELECT campaign_id FROM members) THEN (CASE WHEN regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') IS NULL OR regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') = '' THEN '(unmapped)' ELSE regexp_replace(t.utm_campaign, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') END) END AS campaign_id
  FROM touch1 t LEFT JOIN rules r ON lower(regexp_replace(t.utm_source, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = r.key CROSS JOIN other o
),
staged_touches AS (
  SELECT p.*, v.bad AS lead_bad FROM prepared_touches p JOIN lead_verdict v ON v.prospect_id = p.prospect_id
),
fact_touchpoints AS (
  SELECT prospect_id, touch_seq, touch_date_key, channel_name, campaign_id FROM staged_touches
  WHERE NOT lead_bad AND touch_date_key IS NOT NULL AND touch_date_key BETWEEN 20260101 AND 20261231
),
staged_spend AS (
  SELECT (year((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 10000 + month((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 100 + day((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END))) AS date_key, campaign_id, impressions, clicks, cost_inr AS spend_inr,
    row_number() OVER (PARTITION BY campaign_id, (year((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 10000 + month((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 100 + day((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END))) ORDER BY ingested_at, impressions, clicks, cost_inr) AS day_rank
  FROM ad_spend_daily WHERE campaign_id IN (SELECT campaign_id FROM members)
),
fact_spend AS (
  SELECT date_key, campaign_id, impressions, clicks, spend_inr FROM staged_spend
  WHERE impressions >= 0 AND clicks >= 0 AND spend_inr >= 0 AND clicks <= impressions
    AND date_key BETWEEN 20260101 AND 20261231 AND day_rank = 1
),
