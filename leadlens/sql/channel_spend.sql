-- All-time loaded spend per channel.
-- @warehouse
done AS (SELECT 1)
SELECT m.channel_name, CAST(sum(s.spend_inr) AS DECIMAL(18,2)) AS total_spend_inr
FROM fact_spend s JOIN members m ON m.campaign_id = s.campaign_id GROUP BY m.channel_name
