SELECT transaction_day_of_week, transaction_channel, count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS revenue, count(DISTINCT account_id) AS distinct_accounts
FROM completed_fact
GROUP BY transaction_day_of_week, transaction_channel
