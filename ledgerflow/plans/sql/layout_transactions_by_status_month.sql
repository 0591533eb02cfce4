SELECT transaction_status, transaction_month_start, count(*) AS row_count
FROM fact_transactions GROUP BY transaction_status, transaction_month_start
