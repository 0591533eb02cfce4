-- The 95 declared data tests: not_null counts NULL rows, unique counts repeated values,
-- accepted_values counts distinct invalid values, relationships counts orphan rows.
tests AS (
    SELECT 'source' AS layer, 'customers' AS table_name, 'customerid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS failures FROM core_customers s
    UNION ALL SELECT 'source' AS layer, 'customers' AS table_name, 'email' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM core_customers s
    UNION ALL SELECT 'source' AS layer, 'customers' AS table_name, 'fullname' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE fullname IS NULL) AS BIGINT) AS failures FROM core_customers s
    UNION ALL SELECT 'source' AS layer, 'customers' AS table_name, 'status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM core_customers s
    UNION ALL SELECT 'source' AS layer, 'customers' AS table_name, 'joindate' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE joindate IS NULL) AS BIGINT) AS failures FROM core_customers s
    UNION ALL SELECT 'source', 'customers', 'customerid', 'unique', CAST((SELECT count(*) FROM (SELECT customerid FROM core_customers s WHERE customerid IS NOT NULL GROUP BY customerid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'customers', 'email', 'unique', CAST((SELECT count(*) FROM (SELECT email FROM core_customers s WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'accountid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE accountid IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'customerid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'accounttype' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE accounttype IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'opendate' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE opendate IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source' AS layer, 'accounts' AS table_name, 'balance' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS failures FROM core_accounts s
    UNION ALL SELECT 'source', 'accounts', 'accountid', 'unique', CAST((SELECT count(*) FROM (SELECT accountid FROM core_accounts s WHERE accountid IS NOT NULL GROUP BY accountid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'accounts', 'customerid', 'relationships', CAST(count(*) AS BIGINT) FROM core_accounts s WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM core_customers WHERE customerid IS NOT NULL)
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'transactionid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transactionid IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'accountid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE accountid IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'productid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productid IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'transactiondate' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transactiondate IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'transactionamount' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transactionamount IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'transactiontype' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transactiontype IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source' AS layer, 'account_transactions' AS table_name, 'status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM core_transactions s
    UNION ALL SELECT 'source', 'account_transactions', 'transactionid', 'unique', CAST((SELECT count(*) FROM (SELECT transactionid FROM core_transactions s WHERE transactionid IS NOT NULL GROUP BY transactionid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'account_transactions', 'accountid', 'relationships', CAST(count(*) AS BIGINT) FROM core_transactions s WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT accountid FROM core_accounts WHERE accountid IS NOT NULL)
    UNION ALL SELECT 'source', 'account_transactions', 'productid', 'relationships', CAST(count(*) AS BIGINT) FROM core_transactions s WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM core_products WHERE productid IS NOT NULL)
    UNION ALL SELECT 'source' AS layer, 'products' AS table_name, 'productid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productid IS NULL) AS BIGINT) AS failures FROM core_products s
    UNION ALL SELECT 'source' AS layer, 'products' AS table_name, 'productname' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productname IS NULL) AS BIGINT) AS failures FROM core_products s
    UNION ALL SELECT 'source' AS layer, 'products' AS table_name, 'productsubcategoryid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productsubcategoryid IS NULL) AS BIGINT) AS failures FROM core_products s
    UNION ALL SELECT 'source', 'products', 'productid', 'unique', CAST((SELECT count(*) FROM (SELECT productid FROM core_products s WHERE productid IS NOT NULL GROUP BY productid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'products', 'productname', 'unique', CAST((SELECT count(*) FROM (SELECT productname FROM core_products s WHERE productname IS NOT NULL GROUP BY productname HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'products', 'productsubcategoryid', 'relationships', CAST(count(*) AS BIGINT) FROM core_products s WHERE productsubcategoryid IS NOT NULL AND productsubcategoryid NOT IN (SELECT productsubcategoryid FROM core_product_subcategories WHERE productsubcategoryid IS NOT NULL)
    UNION ALL SELECT 'source' AS layer, 'product_subcategories' AS table_name, 'productsubcategoryid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productsubcategoryid IS NULL) AS BIGINT) AS failures FROM core_product_subcategories s
    UNION ALL SELECT 'source' AS layer, 'product_subcategories' AS table_name, 'productcategoryid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productcategoryid IS NULL) AS BIGINT) AS failures FROM core_product_subcategories s
    UNION ALL SELECT 'source' AS layer, 'product_subcategories' AS table_name, 'productsubcategoryname' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productsubcategoryname IS NULL) AS BIGINT) AS failures FROM core_product_subcategories s
    UNION ALL SELECT 'source', 'product_subcategories', 'productsubcategoryid', 'unique', CAST((SELECT count(*) FROM (SELECT productsubcategoryid FROM core_product_subcategories s WHERE productsubcategoryid IS NOT NULL GROUP BY productsubcategoryid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'product_subcategories', 'productcategoryid', 'relationships', CAST(count(*) AS BIGINT) FROM core_product_subcategories s WHERE productcategoryid IS NOT NULL AND productcategoryid NOT IN (SELECT productcategoryid FROM core_product_categories WHERE productcategoryid IS NOT NULL)
    UNION ALL SELECT 'source' AS layer, 'product_categories' AS table_name, 'productcategoryid' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productcategoryid IS NULL) AS BIGINT) AS failures FROM core_product_categories s
    UNION ALL SELECT 'source' AS layer, 'product_categories' AS table_name, 'productcategoryname' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE productcategoryname IS NULL) AS BIGINT) AS failures FROM core_product_categories s
    UNION ALL SELECT 'source', 'product_categories', 'productcategoryid', 'unique', CAST((SELECT count(*) FROM (SELECT productcategoryid FROM core_product_categories s WHERE productcategoryid IS NOT NULL GROUP BY productcategoryid HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'source', 'product_categories', 'productcategoryname', 'unique', CAST((SELECT count(*) FROM (SELECT productcategoryname FROM core_product_categories s WHERE productcategoryname IS NOT NULL GROUP BY productcategoryname HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM (SELECT customerid AS customer_id, email, fullname AS full_name FROM core_customers) s
    UNION ALL SELECT 'staging' AS layer, 'stg_customers' AS table_name, 'email' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM (SELECT customerid AS customer_id, email, fullname AS full_name FROM core_customers) s
    UNION ALL SELECT 'staging' AS layer, 'stg_customers' AS table_name, 'full_name' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS failures FROM (SELECT customerid AS customer_id, email, fullname AS full_name FROM core_customers) s
    UNION ALL SELECT 'staging', 'stg_customers', 'customer_id', 'unique', CAST((SELECT count(*) FROM (SELECT customer_id FROM (SELECT customerid AS customer_id, email, fullname AS full_name FROM core_customers) s WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging', 'stg_customers', 'email', 'unique', CAST((SELECT count(*) FROM (SELECT email FROM (SELECT customerid AS customer_id, email, fullname AS full_name FROM core_customers) s WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_accounts' AS table_name, 'account_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM (SELECT accountid AS account_id, customerid AS customer_id FROM core_accounts) s
    UNION ALL SELECT 'staging' AS layer, 'stg_accounts' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM (SELECT accountid AS account_id, customerid AS customer_id FROM core_accounts) s
    UNION ALL SELECT 'staging', 'stg_accounts', 'account_id', 'unique', CAST((SELECT count(*) FROM (SELECT account_id FROM (SELECT accountid AS account_id, customerid AS customer_id FROM core_accounts) s WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM (SELECT transactionid AS transaction_id, accountid AS account_id, transactionamount AS transaction_amount FROM core_transactions) s
    UNION ALL SELECT 'staging' AS layer, 'stg_transactions' AS table_name, 'account_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM (SELECT transactionid AS transaction_id, accountid AS account_id, transactionamount AS transaction_amount FROM core_transactions) s
    UNION ALL SELECT 'staging' AS layer, 'stg_transactions' AS table_name, 'transaction_amount' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS BIGINT) AS failures FROM (SELECT transactionid AS transaction_id, accountid AS account_id, transactionamount AS transaction_amount FROM core_transactions) s
    UNION ALL SELECT 'staging', 'stg_transactions', 'transaction_id', 'unique', CAST((SELECT count(*) FROM (SELECT transaction_id FROM (SELECT transactionid AS transaction_id, accountid AS account_id, transactionamount AS transaction_amount FROM core_transactions) s WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_products' AS table_name, 'product_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM (SELECT productid AS product_id FROM core_products) s
    UNION ALL SELECT 'staging', 'stg_products', 'product_id', 'unique', CAST((SELECT count(*) FROM (SELECT product_id FROM (SELECT productid AS product_id FROM core_products) s WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_product_subcategories' AS table_name, 'product_subcategory_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_subcategory_id IS NULL) AS BIGINT) AS failures FROM (SELECT productsubcategoryid AS product_subcategory_id FROM core_product_subcategories) s
    UNION ALL SELECT 'staging', 'stg_product_subcategories', 'product_subcategory_id', 'unique', CAST((SELECT count(*) FROM (SELECT product_subcategory_id FROM (SELECT productsubcategoryid AS product_subcategory_id FROM core_product_subcategories) s WHERE product_subcategory_id IS NOT NULL GROUP BY product_subcategory_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'staging' AS layer, 'stg_product_categories' AS table_name, 'product_category_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_category_id IS NULL) AS BIGINT) AS failures FROM (SELECT productcategoryid AS product_category_id FROM core_product_categories) s
    UNION ALL SELECT 'staging', 'stg_product_categories', 'product_category_id', 'unique', CAST((SELECT count(*) FROM (SELECT product_category_id FROM (SELECT productcategoryid AS product_category_id FROM core_product_categories) s WHERE product_category_id IS NOT NULL GROUP BY product_category_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart' AS layer, 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM dim_customer s
    UNION ALL SELECT 'mart' AS layer, 'dim_customer' AS table_name, 'email' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM dim_customer s
    UNION ALL SELECT 'mart' AS layer, 'dim_customer' AS table_name, 'full_name' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS failures FROM dim_customer s
    UNION ALL SELECT 'mart' AS layer, 'dim_customer' AS table_name, 'customer_status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_status IS NULL) AS BIGINT) AS failures FROM dim_customer s
    UNION ALL SELECT 'mart' AS layer, 'dim_customer' AS table_name, 'join_date' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS failures FROM dim_customer s
    UNION ALL SELECT 'mart', 'dim_customer', 'customer_id', 'unique', CAST((SELECT count(*) FROM (SELECT customer_id FROM dim_customer s WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart', 'dim_customer', 'email', 'unique', CAST((SELECT count(*) FROM (SELECT email FROM dim_customer s WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart', 'dim_customer', 'customer_status', 'accepted_values', CAST(count(DISTINCT customer_status) FILTER (WHERE customer_status NOT IN ('Active', 'Inactive', 'Churned', 'Suspended')) AS BIGINT) FROM dim_customer s
    UNION ALL SELECT 'mart', 'dim_customer', 'gender', 'accepted_values', CAST(count(DISTINCT gender) FILTER (WHERE gender NOT IN ('Male', 'Female', 'Other')) AS BIGINT) FROM dim_customer s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'account_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'account_type' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_type IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'account_status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_status IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'open_date' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE open_date IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart' AS layer, 'dim_account' AS table_name, 'balance' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS failures FROM dim_account s
    UNION ALL SELECT 'mart', 'dim_account', 'account_id', 'unique', CAST((SELECT count(*) FROM (SELECT account_id FROM dim_account s WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart', 'dim_account', 'customer_id', 'relationships', CAST(count(*) AS BIGINT) FROM dim_account s WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_name' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_subcategory_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_subcategory_id IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_subcategory_name' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_subcategory_name IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_category_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_category_id IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart' AS layer, 'dim_product' AS table_name, 'product_category_name' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS failures FROM dim_product s
    UNION ALL SELECT 'mart', 'dim_product', 'product_id', 'unique', CAST((SELECT count(*) FROM (SELECT product_id FROM dim_product s WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'account_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'product_id' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_date' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_amount' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_type' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_type IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_status' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_status IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart' AS layer, 'fact_transactions' AS table_name, 'transaction_channel' AS column_name, 'not_null' AS test_name, CAST(count(*) FILTER (WHERE transaction_channel IS NULL) AS BIGINT) AS failures FROM fact_transactions s
    UNION ALL SELECT 'mart', 'fact_transactions', 'transaction_id', 'unique', CAST((SELECT count(*) FROM (SELECT transaction_id FROM fact_transactions s WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT)
    UNION ALL SELECT 'mart', 'fact_transactions', 'account_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_transactions s WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'mart', 'fact_transactions', 'customer_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_transactions s WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'mart', 'fact_transactions', 'product_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_transactions s WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
)
SELECT layer, table_name, column_name, test_name, failures, failures = 0 AS passed FROM tests
