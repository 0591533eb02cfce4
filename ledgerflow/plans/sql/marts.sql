-- Star schema over the core tables, as-of date 2025-07-31.  Whole years are
-- truncated toward zero: a year counts once its month and day are reached.
dim_customer AS (
    SELECT customerid AS customer_id, fullname AS full_name, dob AS date_of_birth,
           CAST(CASE WHEN dob IS NULL THEN NULL
                     WHEN dob <= DATE '2025-07-31'
                     THEN 2025 - year(dob) - CASE WHEN month(dob) * 100 + day(dob) > 731 THEN 1 ELSE 0 END
                     ELSE -(year(dob) - 2025 - CASE WHEN month(dob) * 100 + day(dob) < 731 THEN 1 ELSE 0 END) END AS INTEGER) AS age,
           gender, region, email, status AS customer_status, joindate AS join_date,
           CAST(CASE WHEN joindate IS NULL THEN NULL
                     WHEN joindate <= DATE '2025-07-31'
                     THEN 2025 - year(joindate) - CASE WHEN month(joindate) * 100 + day(joindate) > 731 THEN 1 ELSE 0 END
                     ELSE -(year(joindate) - 2025 - CASE WHEN month(joindate) * 100 + day(joindate) < 731 THEN 1 ELSE 0 END) END AS INTEGER) AS years_as_customer
    FROM core_customers
),
dim_account AS (
    SELECT a.accountid AS account_id, a.customerid AS customer_id, c.fullname AS customer_name,
           c.region AS customer_region, a.accounttype AS account_type, a.opendate AS open_date,
           a.closeddate AS closed_date, a.status AS account_status, a.registrationid AS registration_id,
           a.balance, CASE WHEN a.closeddate IS NOT NULL THEN 'Closed' ELSE 'Open' END AS is_active
    FROM core_accounts a LEFT JOIN core_customers c ON a.customerid = c.customerid
),
dim_product AS (
    SELECT p.productid AS product_id, p.productname AS product_name,
           s.productsubcategoryid AS product_subcategory_id, s.productsubcategoryname AS product_subcategory_name,
           c.productcategoryid AS product_category_id, c.productcategoryname AS product_category_name
    FROM core_products p
    LEFT JOIN core_product_subcategories s ON p.productsubcategoryid = s.productsubcategoryid
    LEFT JOIN core_product_categories c ON s.productcategoryid = c.productcategoryid
),
fact_transactions AS (
    SELECT t.transactionid AS transaction_id, t.accountid AS account_id, a.customerid AS customer_id,
           t.productid AS product_id, t.transactiondate AS transaction_date,
           CAST(year(t.transactiondate) AS INTEGER) AS transaction_year,
           CAST(month(t.transactiondate) AS INTEGER) AS transaction_month,
           CAST(day(t.transactiondate) AS INTEGER) AS transaction_day,
           CAST(dayofweek(t.transactiondate) AS INTEGER) AS transaction_day_of_week,
           CAST(date_trunc('month', t.transactiondate) AS DATE) AS transaction_month_start,
           t.transactionamount AS transaction_amount, t.transactiontype AS transaction_type,
           t.transactionchannel AS transaction_channel, t.status AS transaction_status,
           a.accounttype AS account_type
    FROM core_transactions t LEFT JOIN core_accounts a ON t.accountid = a.accountid
),
completed_fact AS (
    SELECT * FROM fact_transactions WHERE transaction_status = 'Completed'
)
