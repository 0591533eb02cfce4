yearly AS (
    SELECT c.region, f.transaction_year, CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS revenue
    FROM completed_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.region, f.transaction_year
),
paired AS (
    SELECT y.*, p.revenue AS prev_year_revenue
    FROM yearly y LEFT JOIN yearly p
      ON y.region IS NOT DISTINCT FROM p.region AND p.transaction_year = y.transaction_year - 1
),
scaled AS (
    SELECT *, CAST((revenue - prev_year_revenue) * 100 AS HUGEINT) * 10000 AS a,
           CAST(prev_year_revenue * 100 AS HUGEINT) AS b
    FROM paired
)
SELECT region, transaction_year, revenue, prev_year_revenue,
       CASE WHEN b = 0 OR b IS NULL THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS yoy_pct
FROM scaled
