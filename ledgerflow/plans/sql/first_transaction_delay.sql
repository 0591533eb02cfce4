firsts AS (SELECT customer_id, CAST(min(transaction_date) AS DATE) AS first_completed_date FROM completed_fact GROUP BY customer_id)
SELECT c.customer_id, c.join_date, f.first_completed_date,
       CAST(f.first_completed_date - c.join_date AS INTEGER) AS days_to_first
FROM dim_customer c JOIN firsts f ON c.customer_id = f.customer_id
