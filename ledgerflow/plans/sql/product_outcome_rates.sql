agg AS (
    SELECT product_id, count(*) AS total_count,
           count(*) FILTER (WHERE transaction_status = 'Completed') AS completed_count,
           count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_count,
           count(*) FILTER (WHERE transaction_status = 'Reversed') AS reversed_count
    FROM fact_transactions GROUP BY product_id
)
SELECT a.product_id, p.product_name, a.total_count, a.completed_count, a.failed_count, a.reversed_count,
       CAST(CAST((2 * CAST(a.failed_count AS HUGEINT) * 10000 + a.total_count) // (2 * a.total_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS failed_pct,
       CAST(CAST((2 * CAST(a.reversed_count AS HUGEINT) * 10000 + a.total_count) // (2 * a.total_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS reversed_pct
FROM agg a LEFT JOIN dim_product p ON a.product_id = p.product_id
