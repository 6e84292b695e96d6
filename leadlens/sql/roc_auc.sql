-- ROC-AUC of website time against the conversion label, ties counting half.
WITH s AS (SELECT coalesce(total_time_spent_on_website, 0) AS score, converted AS y FROM leads_raw),
per AS (SELECT score, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY score),
cum AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below FROM per),
t AS (SELECT sum(pos * (below + 0.5 * neg)) AS u, sum(pos) AS p, sum(neg) AS n FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN CAST(u AS DOUBLE) / (CAST(p AS DOUBLE) * n) END AS roc_auc,
  CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives FROM t
