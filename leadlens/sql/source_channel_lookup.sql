-- Every distinct raw utm_source (NULL included) mapped to its channel.
WITH rules AS (
  SELECT key, channel_name, channel_group, is_paid, utm_medium FROM (
    SELECT lower(regexp_replace(source_raw, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS key, channel_name, channel_group, is_paid, utm_medium,
           row_number() OVER (PARTITION BY lower(regexp_replace(source_raw, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) ORDER BY line_no) AS rn
    FROM channel_mapping) WHERE rn = 1
),
other AS (SELECT * FROM rules WHERE key = 'other'),
src AS (SELECT utm_source FROM crm_lead_timeline UNION SELECT utm_source FROM touchpoints)
SELECT s.utm_source, coalesce(r.channel_name, o.channel_name) AS channel_name,
  coalesce(r.channel_group, o.channel_group) AS channel_group, coalesce(r.is_paid, o.is_paid) AS is_paid,
  coalesce(r.utm_medium, o.utm_medium) AS utm_medium
FROM src s LEFT JOIN rules r ON lower(regexp_replace(s.utm_source, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = r.key CROSS JOIN other o
