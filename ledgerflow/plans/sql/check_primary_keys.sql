SELECT 'product_categories' AS table_name, productcategoryid AS key_value, count(*) AS occurrences FROM clean_product_categories GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'product_subcategories', productsubcategoryid, count(*) FROM clean_product_subcategories GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', productid, count(*) FROM clean_products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers', customerid, count(*) FROM clean_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'accounts', accountid, count(*) FROM clean_accounts GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'account_transactions', transactionid, count(*) FROM clean_transactions GROUP BY 2 HAVING count(*) > 1
