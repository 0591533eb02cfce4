accts AS (SELECT customer_id, count(*) AS account_count FROM dim_account GROUP BY customer_id),
activity AS (
    SELECT customer_id, count(*) AS completed_count, CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS completed_total,
           min(transaction_date) AS first_completed_at, max(transaction_date) AS last_completed_at
    FROM completed_fact GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(a.account_count, 0) AS BIGINT) AS account_count,
       CAST(coalesce(t.completed_count, 0) AS BIGINT) AS completed_count,
       coalesce(t.completed_total, CAST(0 AS DECIMAL(25,2))) AS completed_total,
       t.first_completed_at, t.last_completed_at
FROM dim_customer c LEFT JOIN accts a ON c.customer_id = a.customer_id
LEFT JOIN activity t ON c.customer_id = t.customer_id
