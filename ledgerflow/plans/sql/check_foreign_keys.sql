SELECT 'product_subcategories' AS child_table, 'productcategoryid' AS child_column, productcategoryid AS missing_key, count(*) AS child_rows
FROM clean_product_subcategories WHERE productcategoryid NOT IN (SELECT productcategoryid FROM clean_product_categories) GROUP BY productcategoryid
UNION ALL SELECT 'products', 'productsubcategoryid', productsubcategoryid, count(*)
FROM clean_products WHERE productsubcategoryid NOT IN (SELECT productsubcategoryid FROM clean_product_subcategories) GROUP BY productsubcategoryid
UNION ALL SELECT 'accounts', 'customerid', customerid, count(*)
FROM clean_accounts WHERE customerid NOT IN (SELECT customerid FROM clean_customers) GROUP BY customerid
UNION ALL SELECT 'account_transactions', 'accountid', accountid, count(*)
FROM clean_transactions WHERE accountid NOT IN (SELECT accountid FROM clean_accounts) GROUP BY accountid
UNION ALL SELECT 'account_transactions', 'productid', productid, count(*)
FROM clean_transactions WHERE productid NOT IN (SELECT productid FROM clean_products) GROUP BY productid
