-- Flight dates from the plan's day offsets (window 2026-01-01, 304 days).
SELECT campaign_id, campaign_name, platform, objective,
  CAST(DATE '2026-01-01' + start_offset_days AS DATE) AS start_date,
  CAST(DATE '2026-01-01' + coalesce(end_offset_days, 303) AS DATE) AS end_date
FROM campaign_plan
