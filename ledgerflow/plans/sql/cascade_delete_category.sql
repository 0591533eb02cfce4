gone_categories AS (SELECT productcategoryid FROM core_product_categories WHERE productcategoryid = 3),
gone_subcategories AS (SELECT productsubcategoryid FROM core_product_subcategories
                       WHERE productcategoryid IN (SELECT productcategoryid FROM gone_categories)),
gone_products AS (SELECT productid FROM core_products
                  WHERE productsubcategoryid IN (SELECT productsubcategoryid FROM gone_subcategories)),
gone_transactions AS (SELECT transactionid FROM core_transactions WHERE productid IN (SELECT productid FROM gone_products))
SELECT 'product_categories' AS table_name, (SELECT count(*) FROM core_product_categories) AS rows_before,
       (SELECT count(*) FROM gone_categories) AS rows_deleted,
       (SELECT count(*) FROM core_product_categories) - (SELECT count(*) FROM gone_categories) AS rows_after
UNION ALL SELECT 'product_subcategories', (SELECT count(*) FROM core_product_subcategories), (SELECT count(*) FROM gone_subcategories),
       (SELECT count(*) FROM core_product_subcategories) - (SELECT count(*) FROM gone_subcategories)
UNION ALL SELECT 'products', (SELECT count(*) FROM core_products), (SELECT count(*) FROM gone_products),
       (SELECT count(*) FROM core_products) - (SELECT count(*) FROM gone_products)
UNION ALL SELECT 'account_transactions', (SELECT count(*) FROM core_transactions), (SELECT count(*) FROM gone_transactions),
       (SELECT count(*) FROM core_transactions) - (SELECT count(*) FROM gone_transactions)
