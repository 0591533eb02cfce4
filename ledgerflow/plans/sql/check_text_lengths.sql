SELECT 'product_categories' AS table_name, 'productcategoryname' AS column_name, productcategoryid AS row_key, CAST(length(productcategoryname) AS INTEGER) AS length FROM clean_product_categories WHERE length(productcategoryname) > 100
UNION ALL SELECT 'product_subcategories' AS table_name, 'productsubcategoryname' AS column_name, productsubcategoryid AS row_key, CAST(length(productsubcategoryname) AS INTEGER) AS length FROM clean_product_subcategories WHERE length(productsubcategoryname) > 100
UNION ALL SELECT 'products' AS table_name, 'productname' AS column_name, productid AS row_key, CAST(length(productname) AS INTEGER) AS length FROM clean_products WHERE length(productname) > 100
UNION ALL SELECT 'customers' AS table_name, 'fullname' AS column_name, customerid AS row_key, CAST(length(fullname) AS INTEGER) AS length FROM clean_customers WHERE length(fullname) > 255
UNION ALL SELECT 'customers' AS table_name, 'gender' AS column_name, customerid AS row_key, CAST(length(gender) AS INTEGER) AS length FROM clean_customers WHERE length(gender) > 20
UNION ALL SELECT 'customers' AS table_name, 'region' AS column_name, customerid AS row_key, CAST(length(region) AS INTEGER) AS length FROM clean_customers WHERE length(region) > 100
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, customerid AS row_key, CAST(length(email) AS INTEGER) AS length FROM clean_customers WHERE length(email) > 255
UNION ALL SELECT 'customers' AS table_name, 'status' AS column_name, customerid AS row_key, CAST(length(status) AS INTEGER) AS length FROM clean_customers WHERE length(status) > 50
UNION ALL SELECT 'accounts' AS table_name, 'accounttype' AS column_name, accountid AS row_key, CAST(length(accounttype) AS INTEGER) AS length FROM clean_accounts WHERE length(accounttype) > 50
UNION ALL SELECT 'accounts' AS table_name, 'status' AS column_name, accountid AS row_key, CAST(length(status) AS INTEGER) AS length FROM clean_accounts WHERE length(status) > 50
UNION ALL SELECT 'account_transactions' AS table_name, 'transactiontype' AS column_name, transactionid AS row_key, CAST(length(transactiontype) AS INTEGER) AS length FROM clean_transactions WHERE length(transactiontype) > 50
UNION ALL SELECT 'account_transactions' AS table_name, 'transactionchannel' AS column_name, transactionid AS row_key, CAST(length(transactionchannel) AS INTEGER) AS length FROM clean_transactions WHERE length(transactionchannel) > 50
UNION ALL SELECT 'account_transactions' AS table_name, 'status' AS column_name, transactionid AS row_key, CAST(length(status) AS INTEGER) AS length FROM clean_transactions WHERE length(status) > 50
