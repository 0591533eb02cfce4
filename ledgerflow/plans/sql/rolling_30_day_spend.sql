daily AS (
    SELECT customer_id, CAST(transaction_date AS DATE) AS activity_date,
           CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS day_total, count(*) AS day_count
    FROM completed_fact WHERE customer_id IS NOT NULL
    GROUP BY customer_id, CAST(transaction_date AS DATE)
)
SELECT d.customer_id, d.activity_date, d.day_total, d.day_count,
       CAST((SELECT sum(e.day_total) FROM daily e WHERE e.customer_id = d.customer_id
             AND e.activity_date BETWEEN d.activity_date - 29 AND d.activity_date) AS DECIMAL(25,2)) AS rolling_30d_total
FROM daily d
