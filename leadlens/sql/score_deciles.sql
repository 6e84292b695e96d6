-- Rank by website time (descending, ties by prospect_id) and cut into deciles.
WITH s AS (SELECT prospect_id, CAST(coalesce(total_time_spent_on_website, 0) AS BIGINT) AS score FROM leads_raw),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, prospect_id) AS score_rank, count(*) OVER () AS n FROM s)
SELECT prospect_id, score, CAST(score_rank AS BIGINT) AS score_rank,
  CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (10 * (score_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS decile
FROM r
