SELECT transaction_channel, transaction_month_start,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS revenue, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS active_customers
FROM completed_fact
GROUP BY transaction_channel, transaction_month_start
