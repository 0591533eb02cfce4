-- Batch policy: a table loads only when none of its cleaned rows breaks a rule;
-- parent checks use the parent rows this run actually loaded.
pc_batch AS (
    SELECT count(*) AS checked, count(*) FILTER (WHERE f_unique_key OR f_unique_name OR f_nn_name OR f_len_name) AS bad
    FROM pc_flags
),
loaded_pc AS (SELECT productcategoryid FROM clean_product_categories WHERE (SELECT bad FROM pc_batch) = 0),
ps_batch AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE f_unique_key OR f_nn_name OR f_len_name
                            OR productcategoryid NOT IN (SELECT productcategoryid FROM loaded_pc)) AS bad
    FROM ps_flags
),
loaded_ps AS (SELECT productsubcategoryid FROM clean_product_subcategories WHERE (SELECT bad FROM ps_batch) = 0),
pr_batch AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE f_unique_key OR f_nn_name OR f_len_name
                            OR productsubcategoryid NOT IN (SELECT productsubcategoryid FROM loaded_ps)) AS bad
    FROM pr_flags
),
loaded_pr AS (SELECT productid FROM clean_products WHERE (SELECT bad FROM pr_batch) = 0),
cu_batch AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE f_unique_key OR f_unique_email OR f_nn_fullname OR f_nn_email OR f_nn_status
                            OR f_nn_joindate OR f_len_fullname OR f_len_gender OR f_len_region OR f_len_email
                            OR f_len_status OR f_acc_gender) AS bad
    FROM cu_flags
),
loaded_cu AS (SELECT customerid FROM clean_customers WHERE (SELECT bad FROM cu_batch) = 0),
ac_batch AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE f_unique_key OR f_nn_accounttype OR f_nn_opendate OR f_nn_status OR f_nn_balance
                            OR f_len_accounttype OR f_len_status OR f_date_order
                            OR customerid NOT IN (SELECT customerid FROM loaded_cu)) AS bad
    FROM ac_flags
),
loaded_ac AS (SELECT accountid FROM clean_accounts WHERE (SELECT bad FROM ac_batch) = 0),
tx_batch AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE f_unique_key OR f_nn_transactiondate OR f_nn_transactiontype
                            OR f_nn_transactionchannel OR f_nn_status OR f_len_transactiontype
                            OR f_len_transactionchannel OR f_len_status
                            OR accountid NOT IN (SELECT accountid FROM loaded_ac)
                            OR productid NOT IN (SELECT productid FROM loaded_pr)) AS bad
    FROM tx_flags
)
SELECT 'product_categories' AS table_name, checked AS checked_rows, bad AS violating_rows,
       CASE WHEN bad = 0 THEN checked ELSE 0 END AS inserted_rows FROM pc_batch
UNION ALL SELECT 'product_subcategories', checked, bad, CASE WHEN bad = 0 THEN checked ELSE 0 END FROM ps_batch
UNION ALL SELECT 'products', checked, bad, CASE WHEN bad = 0 THEN checked ELSE 0 END FROM pr_batch
UNION ALL SELECT 'customers', checked, bad, CASE WHEN bad = 0 THEN checked ELSE 0 END FROM cu_batch
UNION ALL SELECT 'accounts', checked, bad, CASE WHEN bad = 0 THEN checked ELSE 0 END FROM ac_batch
UNION ALL SELECT 'account_transactions', checked, bad, CASE WHEN bad = 0 THEN checked ELSE 0 END FROM tx_batch
