-- Spend rows of known campaigns, repeats kept.
WITH members AS (
  SELECT campaign_id FROM campaign_master UNION ALL SELECT '(unmapped)' UNION ALL SELECT '(none)'
)
SELECT (year((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 10000 + month((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)) * 100 + day((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END))) AS date_key, campaign_id, impressions, clicks, cost_inr AS spend_inr
FROM ad_spend_daily WHERE campaign_id IN (SELECT campaign_id FROM members)
