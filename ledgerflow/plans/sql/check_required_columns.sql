SELECT 'product_categories' AS table_name, 'productcategoryid' AS column_name, count(*) FILTER (WHERE productcategoryid IS NULL) AS null_rows, count(*) FILTER (WHERE productcategoryid IS NULL) = 0 AS passed FROM clean_product_categories
UNION ALL SELECT 'product_categories' AS table_name, 'productcategoryname' AS column_name, count(*) FILTER (WHERE productcategoryname IS NULL) AS null_rows, count(*) FILTER (WHERE productcategoryname IS NULL) = 0 AS passed FROM clean_product_categories
UNION ALL SELECT 'product_subcategories' AS table_name, 'productsubcategoryid' AS column_name, count(*) FILTER (WHERE productsubcategoryid IS NULL) AS null_rows, count(*) FILTER (WHERE productsubcategoryid IS NULL) = 0 AS passed FROM clean_product_subcategories
UNION ALL SELECT 'product_subcategories' AS table_name, 'productcategoryid' AS column_name, count(*) FILTER (WHERE productcategoryid IS NULL) AS null_rows, count(*) FILTER (WHERE productcategoryid IS NULL) = 0 AS passed FROM clean_product_subcategories
UNION ALL SELECT 'product_subcategories' AS table_name, 'productsubcategoryname' AS column_name, count(*) FILTER (WHERE productsubcategoryname IS NULL) AS null_rows, count(*) FILTER (WHERE productsubcategoryname IS NULL) = 0 AS passed FROM clean_product_subcategories
UNION ALL SELECT 'products' AS table_name, 'productid' AS column_name, count(*) FILTER (WHERE productid IS NULL) AS null_rows, count(*) FILTER (WHERE productid IS NULL) = 0 AS passed FROM clean_products
UNION ALL SELECT 'products' AS table_name, 'productsubcategoryid' AS column_name, count(*) FILTER (WHERE productsubcategoryid IS NULL) AS null_rows, count(*) FILTER (WHERE productsubcategoryid IS NULL) = 0 AS passed FROM clean_products
UNION ALL SELECT 'products' AS table_name, 'productname' AS column_name, count(*) FILTER (WHERE productname IS NULL) AS null_rows, count(*) FILTER (WHERE productname IS NULL) = 0 AS passed FROM clean_products
UNION ALL SELECT 'customers' AS table_name, 'customerid' AS column_name, count(*) FILTER (WHERE customerid IS NULL) AS null_rows, count(*) FILTER (WHERE customerid IS NULL) = 0 AS passed FROM clean_customers
UNION ALL SELECT 'customers' AS table_name, 'fullname' AS column_name, count(*) FILTER (WHERE fullname IS NULL) AS null_rows, count(*) FILTER (WHERE fullname IS NULL) = 0 AS passed FROM clean_customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows, count(*) FILTER (WHERE email IS NULL) = 0 AS passed FROM clean_customers
UNION ALL SELECT 'customers' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows, count(*) FILTER (WHERE status IS NULL) = 0 AS passed FROM clean_customers
UNION ALL SELECT 'customers' AS table_name, 'joindate' AS column_name, count(*) FILTER (WHERE joindate IS NULL) AS null_rows, count(*) FILTER (WHERE joindate IS NULL) = 0 AS passed FROM clean_customers
UNION ALL SELECT 'accounts' AS table_name, 'accountid' AS column_name, count(*) FILTER (WHERE accountid IS NULL) AS null_rows, count(*) FILTER (WHERE accountid IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'accounts' AS table_name, 'customerid' AS column_name, count(*) FILTER (WHERE customerid IS NULL) AS null_rows, count(*) FILTER (WHERE customerid IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'accounts' AS table_name, 'accounttype' AS column_name, count(*) FILTER (WHERE accounttype IS NULL) AS null_rows, count(*) FILTER (WHERE accounttype IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'accounts' AS table_name, 'opendate' AS column_name, count(*) FILTER (WHERE opendate IS NULL) AS null_rows, count(*) FILTER (WHERE opendate IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'accounts' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows, count(*) FILTER (WHERE status IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'accounts' AS table_name, 'balance' AS column_name, count(*) FILTER (WHERE balance IS NULL) AS null_rows, count(*) FILTER (WHERE balance IS NULL) = 0 AS passed FROM clean_accounts
UNION ALL SELECT 'account_transactions' AS table_name, 'transactionid' AS column_name, count(*) FILTER (WHERE transactionid IS NULL) AS null_rows, count(*) FILTER (WHERE transactionid IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'accountid' AS column_name, count(*) FILTER (WHERE accountid IS NULL) AS null_rows, count(*) FILTER (WHERE accountid IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transactiondate' AS column_name, count(*) FILTER (WHERE transactiondate IS NULL) AS null_rows, count(*) FILTER (WHERE transactiondate IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transactionamount' AS column_name, count(*) FILTER (WHERE transactionamount IS NULL) AS null_rows, count(*) FILTER (WHERE transactionamount IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transactiontype' AS column_name, count(*) FILTER (WHERE transactiontype IS NULL) AS null_rows, count(*) FILTER (WHERE transactiontype IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transactionchannel' AS column_name, count(*) FILTER (WHERE transactionchannel IS NULL) AS null_rows, count(*) FILTER (WHERE transactionchannel IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'productid' AS column_name, count(*) FILTER (WHERE productid IS NULL) AS null_rows, count(*) FILTER (WHERE productid IS NULL) = 0 AS passed FROM clean_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows, count(*) FILTER (WHERE status IS NULL) = 0 AS passed FROM clean_transactions
