SELECT 'product_categories' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM product_categories) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE productcategoryid IS NULL) AS null_key_rows FROM (SELECT DISTINCT productcategoryid, productcategoryname FROM product_categories)) d,
     (SELECT count(*) AS loaded_rows FROM core_product_categories) l
UNION ALL
SELECT 'product_subcategories' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM product_subcategories) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE productsubcategoryid IS NULL OR productcategoryid IS NULL) AS null_key_rows FROM (SELECT DISTINCT productsubcategoryid, productcategoryid, productsubcategoryname FROM product_subcategories)) d,
     (SELECT count(*) AS loaded_rows FROM core_product_subcategories) l
UNION ALL
SELECT 'products' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM products) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE productid IS NULL) AS null_key_rows FROM (SELECT DISTINCT productid, productsubcategoryid, productname FROM products)) d,
     (SELECT count(*) AS loaded_rows FROM core_products) l
UNION ALL
SELECT 'customers' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM customers) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE customerid IS NULL) AS null_key_rows FROM (SELECT DISTINCT customerid, fullname, dob, gender, region, email, status, joindate FROM customers)) d,
     (SELECT count(*) AS loaded_rows FROM core_customers) l
UNION ALL
SELECT 'accounts' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM accounts) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE accountid IS NULL) AS null_key_rows FROM (SELECT DISTINCT accountid, customerid, accounttype, opendate, closeddate, status, registrationid, balance FROM accounts)) d,
     (SELECT count(*) AS loaded_rows FROM core_accounts) l
UNION ALL
SELECT 'account_transactions' AS table_name, r.raw_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows, d.null_key_rows,
       d.distinct_rows - d.null_key_rows AS cleaned_rows, l.loaded_rows,
       d.distinct_rows - d.null_key_rows - l.loaded_rows AS quarantined_rows
FROM (SELECT count(*) AS raw_rows FROM account_transactions) r,
     (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE transactionid IS NULL) AS null_key_rows FROM (SELECT DISTINCT transactionid, accountid, transactiondate, transactionamount, transactiontype, transactionchannel, productid, status FROM account_transactions)) d,
     (SELECT count(*) AS loaded_rows FROM core_transactions) l
