-- Whole-business totals over the loaded warehouse.
-- @warehouse
a AS (SELECT CAST(coalesce(sum(spend_inr), 0) AS DECIMAL(18,2)) AS total_spend_inr FROM fact_spend),
b AS (SELECT count(*) AS leads, CAST(coalesce(sum(converted_flag), 0) AS BIGINT) AS enrollments FROM fact_leads),
c AS (SELECT count(*) AS touches FROM fact_touchpoints)
SELECT total_spend_inr, leads, enrollments, touches,
  CASE WHEN leads > 0 THEN CAST((2 * touches * 100 + leads) // (2 * leads) AS DOUBLE) / 100 END AS touches_per_lead
FROM a, b, c
