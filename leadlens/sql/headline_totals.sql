-- Spend, impressions and clicks over all loaded spend.
-- @warehouse
done AS (SELECT 1)
SELECT CAST(coalesce(sum(s.spend_inr), 0) AS DECIMAL(18,2)) AS total_spend_inr,
  CAST(coalesce(sum(s.impressions), 0) AS BIGINT) AS total_impressions,
  CAST(coalesce(sum(s.clicks), 0) AS BIGINT) AS total_clicks
FROM fact_spend s JOIN members m ON m.campaign_id = s.campaign_id
