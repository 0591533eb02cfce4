monthly AS (
    SELECT p.product_category_name AS category_name, f.transaction_month_start,
           CAST(sum(f.transaction_amount) AS DECIMAL(25,2)) AS revenue, count(*) AS transaction_count
    FROM completed_fact f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_category_name, f.transaction_month_start
)
SELECT category_name, transaction_month_start, revenue, transaction_count,
       CAST(sum(revenue) OVER (PARTITION BY category_name ORDER BY transaction_month_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_total
FROM monthly
