per_product AS (
    SELECT p.product_category_name AS category_name, f.product_id, p.product_name,
           CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS revenue, count(*) AS transaction_count
    FROM completed_fact f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_category_name, f.product_id, p.product_name
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS revenue_rank,
           CAST(revenue * 100 AS HUGEINT) * 10000 AS a,
           CAST(sum(revenue) OVER (PARTITION BY category_name) * 100 AS HUGEINT) AS b
    FROM per_product
)
SELECT category_name, CAST(revenue_rank AS BIGINT) AS revenue_rank, product_id, product_name, revenue, transaction_count,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS share_pct
FROM ranked WHERE revenue_rank <= 10
