-- Row-by-row validation of the cleaned tables, parent first.  Each *_flags
-- CTE holds one boolean per declared rule; core_* keeps rows breaking none,
-- and the quarantine lists every (row, rule) pair that fails.
pc_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY productcategoryid) > 1 AS f_unique_key,
           coalesce(productcategoryname IS NOT NULL AND count(*) OVER (PARTITION BY productcategoryname) > 1, false) AS f_unique_name,
           productcategoryname IS NULL AS f_nn_name,
           coalesce(length(productcategoryname) > 100, false) AS f_len_name
    FROM clean_product_categories c
),
core_product_categories AS (
    SELECT productcategoryid, productcategoryname FROM pc_flags
    WHERE NOT (f_unique_key OR f_unique_name OR f_nn_name OR f_len_name)
),
ps_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY productsubcategoryid) > 1 AS f_unique_key,
           productsubcategoryname IS NULL AS f_nn_name,
           coalesce(length(productsubcategoryname) > 100, false) AS f_len_name,
           productcategoryid NOT IN (SELECT productcategoryid FROM core_product_categories) AS f_rel_cat
    FROM clean_product_subcategories c
),
core_product_subcategories AS (
    SELECT productsubcategoryid, productcategoryid, productsubcategoryname FROM ps_flags
    WHERE NOT (f_unique_key OR f_nn_name OR f_len_name OR f_rel_cat)
),
pr_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY productid) > 1 AS f_unique_key,
           productname IS NULL AS f_nn_name,
           coalesce(length(productname) > 100, false) AS f_len_name,
           productsubcategoryid NOT IN (SELECT productsubcategoryid FROM core_product_subcategories) AS f_rel_sub
    FROM clean_products c
),
core_products AS (
    SELECT productid, productsubcategoryid, productname FROM pr_flags
    WHERE NOT (f_unique_key OR f_nn_name OR f_len_name OR f_rel_sub)
),
cu_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY customerid) > 1 AS f_unique_key,
           coalesce(email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1, false) AS f_unique_email,
           fullname IS NULL AS f_nn_fullname,
           email IS NULL AS f_nn_email,
           status IS NULL AS f_nn_status,
           joindate IS NULL AS f_nn_joindate,
           coalesce(length(fullname) > 255, false) AS f_len_fullname,
           coalesce(length(gender) > 20, false) AS f_len_gender,
           coalesce(length(region) > 100, false) AS f_len_region,
           coalesce(length(email) > 255, false) AS f_len_email,
           coalesce(length(status) > 50, false) AS f_len_status,
           coalesce(gender NOT IN ('Male', 'Female', 'Other'), false) AS f_acc_gender
    FROM clean_customers c
),
core_customers AS (
    SELECT customerid, fullname, dob, gender, region, email, status, joindate FROM cu_flags
    WHERE NOT (f_unique_key OR f_unique_email OR f_nn_fullname OR f_nn_email OR f_nn_status OR f_nn_joindate
               OR f_len_fullname OR f_len_gender OR f_len_region OR f_len_email OR f_len_status OR f_acc_gender)
),
ac_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY accountid) > 1 AS f_unique_key,
           accounttype IS NULL AS f_nn_accounttype,
           opendate IS NULL AS f_nn_opendate,
           status IS NULL AS f_nn_status,
           balance IS NULL AS f_nn_balance,
           coalesce(length(accounttype) > 50, false) AS f_len_accounttype,
           coalesce(length(status) > 50, false) AS f_len_status,
           coalesce(closeddate < opendate, false) AS f_date_order,
           customerid NOT IN (SELECT customerid FROM core_customers) AS f_rel_customer
    FROM clean_accounts c
),
core_accounts AS (
    SELECT accountid, customerid, accounttype, opendate, closeddate, status, registrationid, balance FROM ac_flags
    WHERE NOT (f_unique_key OR f_nn_accounttype OR f_nn_opendate OR f_nn_status OR f_nn_balance
               OR f_len_accounttype OR f_len_status OR f_date_order OR f_rel_customer)
),
tx_flags AS (
    SELECT c.*,
           count(*) OVER (PARTITION BY transactionid) > 1 AS f_unique_key,
           transactiondate IS NULL AS f_nn_transactiondate,
           transactiontype IS NULL AS f_nn_transactiontype,
           transactionchannel IS NULL AS f_nn_transactionchannel,
           status IS NULL AS f_nn_status,
           coalesce(length(transactiontype) > 50, false) AS f_len_transactiontype,
           coalesce(length(transactionchannel) > 50, false) AS f_len_transactionchannel,
           coalesce(length(status) > 50, false) AS f_len_status,
           accountid NOT IN (SELECT accountid FROM core_accounts) AS f_rel_account,
           productid NOT IN (SELECT productid FROM core_products) AS f_rel_product
    FROM clean_transactions c
),
core_transactions AS (
    SELECT transactionid, accountid, transactiondate, transactionamount, transactiontype, transactionchannel,
           productid, status FROM tx_flags
    WHERE NOT (f_unique_key OR f_nn_transactiondate OR f_nn_transactiontype OR f_nn_transactionchannel OR f_nn_status
               OR f_len_transactiontype OR f_len_transactionchannel OR f_len_status OR f_rel_account OR f_rel_product)
),
quarantine AS (
    SELECT 'product_categories' AS table_name, productcategoryid AS row_key, 'unique' AS rule, 'productcategoryid' AS column_name FROM pc_flags WHERE f_unique_key
    UNION ALL SELECT 'product_categories', productcategoryid, 'unique', 'productcategoryname' FROM pc_flags WHERE f_unique_name
    UNION ALL SELECT 'product_categories', productcategoryid, 'not_null', 'productcategoryname' FROM pc_flags WHERE f_nn_name
    UNION ALL SELECT 'product_categories', productcategoryid, 'length', 'productcategoryname' FROM pc_flags WHERE f_len_name
    UNION ALL SELECT 'product_subcategories', productsubcategoryid, 'unique', 'productsubcategoryid' FROM ps_flags WHERE f_unique_key
    UNION ALL SELECT 'product_subcategories', productsubcategoryid, 'not_null', 'productsubcategoryname' FROM ps_flags WHERE f_nn_name
    UNION ALL SELECT 'product_subcategories', productsubcategoryid, 'length', 'productsubcategoryname' FROM ps_flags WHERE f_len_name
    UNION ALL SELECT 'product_subcategories', productsubcategoryid, 'relationship', 'productcategoryid' FROM ps_flags WHERE f_rel_cat
    UNION ALL SELECT 'products', productid, 'unique', 'productid' FROM pr_flags WHERE f_unique_key
    UNION ALL SELECT 'products', productid, 'not_null', 'productname' FROM pr_flags WHERE f_nn_name
    UNION ALL SELECT 'products', productid, 'length', 'productname' FROM pr_flags WHERE f_len_name
    UNION ALL SELECT 'products', productid, 'relationship', 'productsubcategoryid' FROM pr_flags WHERE f_rel_sub
    UNION ALL SELECT 'customers', customerid, 'unique', 'customerid' FROM cu_flags WHERE f_unique_key
    UNION ALL SELECT 'customers', customerid, 'unique', 'email' FROM cu_flags WHERE f_unique_email
    UNION ALL SELECT 'customers', customerid, 'not_null', 'fullname' FROM cu_flags WHERE f_nn_fullname
    UNION ALL SELECT 'customers', customerid, 'not_null', 'email' FROM cu_flags WHERE f_nn_email
    UNION ALL SELECT 'customers', customerid, 'not_null', 'status' FROM cu_flags WHERE f_nn_status
    UNION ALL SELECT 'customers', customerid, 'not_null', 'joindate' FROM cu_flags WHERE f_nn_joindate
    UNION ALL SELECT 'customers', customerid, 'length', 'fullname' FROM cu_flags WHERE f_len_fullname
    UNION ALL SELECT 'customers', customerid, 'length', 'gender' FROM cu_flags WHERE f_len_gender
    UNION ALL SELECT 'customers', customerid, 'length', 'region' FROM cu_flags WHERE f_len_region
    UNION ALL SELECT 'customers', customerid, 'length', 'email' FROM cu_flags WHERE f_len_email
    UNION ALL SELECT 'customers', customerid, 'length', 'status' FROM cu_flags WHERE f_len_status
    UNION ALL SELECT 'customers', customerid, 'accepted_values', 'gender' FROM cu_flags WHERE f_acc_gender
    UNION ALL SELECT 'accounts', accountid, 'unique', 'accountid' FROM ac_flags WHERE f_unique_key
    UNION ALL SELECT 'accounts', accountid, 'not_null', 'accounttype' FROM ac_flags WHERE f_nn_accounttype
    UNION ALL SELECT 'accounts', accountid, 'not_null', 'opendate' FROM ac_flags WHERE f_nn_opendate
    UNION ALL SELECT 'accounts', accountid, 'not_null', 'status' FROM ac_flags WHERE f_nn_status
    UNION ALL SELECT 'accounts', accountid, 'not_null', 'balance' FROM ac_flags WHERE f_nn_balance
    UNION ALL SELECT 'accounts', accountid, 'length', 'accounttype' FROM ac_flags WHERE f_len_accounttype
    UNION ALL SELECT 'accounts', accountid, 'length', 'status' FROM ac_flags WHERE f_len_status
    UNION ALL SELECT 'accounts', accountid, 'date_order', 'opendate' FROM ac_flags WHERE f_date_order
    UNION ALL SELECT 'accounts', accountid, 'relationship', 'customerid' FROM ac_flags WHERE f_rel_customer
    UNION ALL SELECT 'account_transactions', transactionid, 'unique', 'transactionid' FROM tx_flags WHERE f_unique_key
    UNION ALL SELECT 'account_transactions', transactionid, 'not_null', 'transactiondate' FROM tx_flags WHERE f_nn_transactiondate
    UNION ALL SELECT 'account_transactions', transactionid, 'not_null', 'transactiontype' FROM tx_flags WHERE f_nn_transactiontype
    UNION ALL SELECT 'account_transactions', transactionid, 'not_null', 'transactionchannel' FROM tx_flags WHERE f_nn_transactionchannel
    UNION ALL SELECT 'account_transactions', transactionid, 'not_null', 'status' FROM tx_flags WHERE f_nn_status
    UNION ALL SELECT 'account_transactions', transactionid, 'length', 'transactiontype' FROM tx_flags WHERE f_len_transactiontype
    UNION ALL SELECT 'account_transactions', transactionid, 'length', 'transactionchannel' FROM tx_flags WHERE f_len_transactionchannel
    UNION ALL SELECT 'account_transactions', transactionid, 'length', 'status' FROM tx_flags WHERE f_len_status
    UNION ALL SELECT 'account_transactions', transactionid, 'relationship', 'accountid' FROM tx_flags WHERE f_rel_account
    UNION ALL SELECT 'account_transactions', transactionid, 'relationship', 'productid' FROM tx_flags WHERE f_rel_product
)
