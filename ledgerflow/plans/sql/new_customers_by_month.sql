monthly AS (
    SELECT region, CAST(date_trunc('month', join_date) AS DATE) AS join_month, count(*) AS new_customers
    FROM dim_customer GROUP BY region, CAST(date_trunc('month', join_date) AS DATE)
)
SELECT region, join_month, new_customers,
       CAST(sum(new_customers) OVER (PARTITION BY region ORDER BY join_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM monthly
