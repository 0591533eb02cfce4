SELECT 'product_categories' AS table_name, count(*) AS loaded_rows, 0 AS inserted_on_restart FROM core_product_categories
UNION ALL SELECT 'product_subcategories', count(*), 0 FROM core_product_subcategories
UNION ALL SELECT 'products', count(*), 0 FROM core_products
UNION ALL SELECT 'customers', count(*), count(*) FROM core_customers
UNION ALL SELECT 'accounts', count(*), count(*) FROM core_accounts
UNION ALL SELECT 'account_transactions', count(*), count(*) FROM core_transactions
