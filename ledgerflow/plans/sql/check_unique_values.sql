SELECT 'customers' AS table_name, 'email' AS column_name, email AS value, count(*) AS occurrences
FROM clean_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'product_categories', 'productcategoryname', productcategoryname, count(*)
FROM clean_product_categories WHERE productcategoryname IS NOT NULL GROUP BY productcategoryname HAVING count(*) > 1
UNION ALL SELECT 'products', 'productname', productname, count(*)
FROM clean_products WHERE productname IS NOT NULL GROUP BY productname HAVING count(*) > 1
