spend AS (
    SELECT p.product_category_name AS category_name, f.customer_id,
           CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS total_spend, count(*) AS transaction_count
    FROM completed_fact f
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY p.product_category_name, f.customer_id
),
ranked AS (
    SELECT s.*, c.full_name, c.region,
           rank() OVER (PARTITION BY category_name ORDER BY total_spend DESC) AS spend_rank,
           rank() OVER (PARTITION BY category_name ORDER BY total_spend ASC) AS asc_rank,
           count(*) OVER (PARTITION BY category_name) AS n,
           CAST(total_spend * 100 AS HUGEINT) AS spend_cents
    FROM spend s JOIN dim_customer c ON s.customer_id = c.customer_id
)
SELECT category_name, CAST(spend_rank AS BIGINT) AS spend_rank, full_name, region, total_spend,
       CAST(transaction_count AS BIGINT) AS transaction_count,
       CAST(CAST(sign(spend_cents) * ((2 * abs(spend_cents) + transaction_count) // (2 * transaction_count)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_transaction_amount,
       CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(38,1))
            ELSE CAST(CAST(((2 * CAST(asc_rank - 1 AS HUGEINT) * 1000 + (n - 1)) // (2 * (n - 1))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) END AS spend_percentile_pct
FROM ranked
WHERE spend_rank <= 10
