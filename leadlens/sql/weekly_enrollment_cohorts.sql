-- Weekly creation cohorts with conversion, enrollment lag and 60-day maturity.
-- @warehouse
lv AS (
  SELECT make_date(created_date_key // 10000, (created_date_key // 100) % 100, created_date_key % 100) AS created,
    make_date(enrollment_date_key // 10000, (enrollment_date_key // 100) % 100, enrollment_date_key % 100) AS enrolled,
    converted_flag, commission_inr
  FROM fact_leads
),
latest AS (SELECT max(created) AS latest FROM lv),
g AS (
  SELECT year(created) AS year_num, CAST(date_trunc('week', created) AS DATE) AS week_start_date,
    count(*) AS n, sum(converted_flag) AS enr,
    sum(CASE WHEN converted_flag = 1 THEN date_diff('day', created, enrolled) END) AS lag_sum,
    count(CASE WHEN converted_flag = 1 THEN 1 END) AS lag_n,
    CAST(round(sum(coalesce(commission_inr, 0)) * 100) AS HUGEINT) AS cc
  FROM lv GROUP BY 1, 2
)
SELECT CAST(year_num AS INTEGER) AS year_num, week_start_date,
  CASE WHEN week_start_date + INTERVAL 60 DAY <= (SELECT latest FROM latest) THEN 'MATURED' ELSE 'MATURING' END AS cohort_status,
  CAST(n AS BIGINT) AS cohort_leads, CAST(enr AS BIGINT) AS enrollments,
  CAST((2 * enr * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS conversion_rate_pct,
  CASE WHEN lag_n > 0 THEN CAST((2 * lag_sum * 10 + lag_n) // (2 * lag_n) AS DOUBLE) / 10 END AS avg_days_to_enroll,
  CAST(cc AS DECIMAL(18,0)) / 100 AS cohort_commission_inr,
  CAST((2 * cc + n) // (2 * n) AS DOUBLE) / 100 AS rev_per_lead_inr
FROM g
