uses AS (
    SELECT DISTINCT customer_id, product_id FROM completed_fact WHERE customer_id IS NOT NULL
),
users AS (
    SELECT product_id, count(*) AS n FROM uses GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_customers
    FROM uses a JOIN uses b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, common_customers,
       common_customers * CAST((SELECT count(DISTINCT customer_id) FROM uses) AS DOUBLE) / (ua.n * ub.n) AS lift
FROM pairs JOIN users ua ON ua.product_id = product_a JOIN users ub ON ub.product_id = product_b
