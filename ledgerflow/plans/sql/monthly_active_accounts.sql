SELECT transaction_month_start, count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT customer_id) AS active_customers, count(*) AS transaction_count
FROM completed_fact GROUP BY transaction_month_start
