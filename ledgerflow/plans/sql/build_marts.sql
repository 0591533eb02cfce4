SELECT 'dim_customer' AS mart_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count FROM dim_customer
UNION ALL SELECT 'dim_account', count(*), count(DISTINCT account_id) FROM dim_account
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'fact_transactions', count(*), count(DISTINCT transaction_id) FROM fact_transactions
