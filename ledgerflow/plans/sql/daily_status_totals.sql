SELECT CAST(transaction_date AS DATE) AS transaction_day_date, transaction_status, count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS amount_total
FROM fact_transactions
GROUP BY CAST(transaction_date AS DATE), transaction_status
