mix AS (
    SELECT c.region, f.transaction_channel, CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS revenue,
           count(*) AS transaction_count
    FROM completed_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.region, f.transaction_channel
),
scaled AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) * 10000 AS a,
           CAST(sum(revenue) OVER (PARTITION BY region) * 100 AS HUGEINT) AS b
    FROM mix
)
SELECT region, transaction_channel, revenue, transaction_count,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS share_pct
FROM scaled
