cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month FROM dim_customer
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
),
activity AS (
    SELECT DISTINCT customer_id, transaction_month_start AS activity_month FROM completed_fact
),
active AS (
    SELECT c.cohort_month, a.activity_month, count(*) AS active_customers
    FROM activity a JOIN cohorts c ON a.customer_id = c.customer_id
    GROUP BY c.cohort_month, a.activity_month
)
SELECT a.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size, a.activity_month,
       CAST((year(a.activity_month) - year(a.cohort_month)) * 12 + month(a.activity_month) - month(a.cohort_month) AS INTEGER) AS months_since_join,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(CAST((2 * CAST(a.active_customers AS HUGEINT) * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS retention_rate_pct
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
