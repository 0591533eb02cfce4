monthly AS (
    SELECT c.region, f.transaction_month_start,
           CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS monthly_revenue, count(*) AS transaction_count
    FROM completed_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.region, f.transaction_month_start
),
windowed AS (
    SELECT *,
           CAST(sum(monthly_revenue) OVER (PARTITION BY region ORDER BY transaction_month_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_total,
           lag(monthly_revenue) OVER (PARTITION BY region ORDER BY transaction_month_start) AS prev_month_revenue
    FROM monthly
),
scaled AS (
    SELECT *, CAST((monthly_revenue - prev_month_revenue) * 100 AS HUGEINT) * 10000 AS a,
           CAST(prev_month_revenue * 100 AS HUGEINT) AS b
    FROM windowed
)
SELECT region, transaction_month_start, monthly_revenue, transaction_count, running_total, prev_month_revenue,
       CASE WHEN b = 0 OR b IS NULL THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS mom_growth_pct
FROM scaled
