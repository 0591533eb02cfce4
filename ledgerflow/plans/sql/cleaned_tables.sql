-- Cleaned raw tables: whole-row distinct, keyless rows dropped, values typed.
-- White space of any kind is [\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}].
-- A number is [+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? after stripping.
clean_product_categories AS (
    SELECT CAST(productcategoryid AS BIGINT) AS productcategoryid,
           regexp_replace(regexp_replace(productcategoryname, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS productcategoryname
    FROM (SELECT DISTINCT productcategoryid, productcategoryname FROM product_categories) r
    WHERE productcategoryid IS NOT NULL
),
clean_product_subcategories AS (
    SELECT CAST(productsubcategoryid AS BIGINT) AS productsubcategoryid,
           CAST(productcategoryid AS BIGINT) AS productcategoryid,
           regexp_replace(regexp_replace(productsubcategoryname, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS productsubcategoryname
    FROM (SELECT DISTINCT productsubcategoryid, productcategoryid, productsubcategoryname FROM product_subcategories) r
    WHERE productsubcategoryid IS NOT NULL AND productcategoryid IS NOT NULL
),
clean_products AS (
    SELECT CAST(productid AS BIGINT) AS productid,
           CAST(productsubcategoryid AS BIGINT) AS productsubcategoryid,
           regexp_replace(regexp_replace(productname, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS productname
    FROM (SELECT DISTINCT productid, productsubcategoryid, productname FROM products) r
    WHERE productid IS NOT NULL
),
customers_stripped AS (
    SELECT customerid,
           regexp_replace(regexp_replace(fullname, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS fullname,
           regexp_replace(regexp_replace(dob, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS dob_text,
           regexp_replace(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS gender,
           regexp_replace(regexp_replace(region, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS region,
           lower(regexp_replace(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '')) AS email,
           regexp_replace(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS status,
           regexp_replace(regexp_replace(joindate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS joindate_text
    FROM (SELECT DISTINCT customerid, fullname, dob, gender, region, email, status, joindate FROM customers) r
    WHERE customerid IS NOT NULL
),
clean_customers AS (
    SELECT CAST(customerid AS BIGINT) AS customerid, fullname,
           CASE WHEN regexp_full_match(dob_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(dob_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(dob_text, '%d/%m/%Y') AS DATE) END AS dob,
           gender, region, email, status,
           CASE WHEN regexp_full_match(joindate_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(joindate_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(joindate_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(joindate_text, '%d/%m/%Y') AS DATE) END AS joindate
    FROM customers_stripped
),
accounts_stripped AS (
    SELECT accountid, customerid,
           regexp_replace(regexp_replace(accounttype, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS accounttype,
           regexp_replace(regexp_replace(opendate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS open_text,
           regexp_replace(regexp_replace(closeddate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS closed_text,
           regexp_replace(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS status,
           registrationid,
           regexp_replace(regexp_replace(balance, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS balance_text
    FROM (SELECT DISTINCT accountid, customerid, accounttype, opendate, closeddate, status, registrationid, balance FROM accounts) r
    WHERE accountid IS NOT NULL
),
accounts_typed AS (
    SELECT CAST(accountid AS BIGINT) AS accountid, CAST(customerid AS BIGINT) AS customerid, accounttype,
           CASE WHEN regexp_full_match(open_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(open_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(open_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(open_text, '%d/%m/%Y') AS DATE) END AS opendate,
           CASE WHEN regexp_full_match(closed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(closed_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(closed_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(closed_text, '%d/%m/%Y') AS DATE) END AS closeddate,
           status, CAST(registrationid AS INTEGER) AS registrationid,
           CASE WHEN regexp_full_match(balance_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(balance_text AS DECIMAL(15,2)) ELSE CAST(0 AS DECIMAL(15,2)) END AS balance
    FROM accounts_stripped
),
clean_accounts AS (
    SELECT accountid, customerid, accounttype,
           CASE WHEN closeddate < opendate THEN closeddate ELSE opendate END AS opendate,
           CASE WHEN closeddate < opendate THEN opendate ELSE closeddate END AS closeddate,
           status, registrationid, balance
    FROM accounts_typed
),
transactions_stripped AS (
    SELECT transactionid AS raw_transactionid, accountid AS raw_accountid, transactiondate AS raw_transactiondate,
           transactionamount AS raw_transactionamount, transactiontype AS raw_transactiontype,
           transactionchannel AS raw_transactionchannel, productid AS raw_productid, status AS raw_status,
           received_at,
           regexp_replace(regexp_replace(transactiondate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS date_text,
           regexp_replace(regexp_replace(transactionamount, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS amount_text,
           regexp_replace(regexp_replace(transactiontype, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS transactiontype,
           regexp_replace(regexp_replace(transactionchannel, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS transactionchannel,
           regexp_replace(regexp_replace(productid, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS product_text,
           regexp_replace(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS status
    FROM account_transactions
    WHERE transactionid IS NOT NULL
),
parsed_transactions AS (
    SELECT raw_transactionid, raw_accountid, raw_transactiondate, raw_transactionamount, raw_transactiontype,
           raw_transactionchannel, raw_productid, raw_status, received_at, date_text, amount_text, product_text,
           CAST(raw_transactionid AS BIGINT) AS transactionid, CAST(raw_accountid AS BIGINT) AS accountid,
           CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(timezone('UTC', try_cast(date_text AS TIMESTAMPTZ)) AS TIMESTAMP)
                WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_strptime(date_text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END AS transactiondate,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(amount_text AS DECIMAL(15,2)) ELSE CAST(0 AS DECIMAL(15,2)) END AS transactionamount,
           transactiontype, transactionchannel,
           CASE WHEN regexp_full_match(product_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trunc(CAST(product_text AS DECIMAL(38,6))) AS BIGINT) ELSE CAST(0 AS BIGINT) END AS productid,
           status
    FROM transactions_stripped
),
distinct_raw_transactions AS (
    SELECT DISTINCT raw_transactionid, raw_accountid, raw_transactiondate, raw_transactionamount, raw_transactiontype,
           raw_transactionchannel, raw_productid, raw_status, date_text, amount_text, product_text,
           transactionid, accountid, transactiondate, transactionamount, transactiontype, transactionchannel, productid, status
    FROM parsed_transactions
),
clean_transactions AS (
    SELECT transactionid, accountid, transactiondate, transactionamount, transactiontype, transactionchannel, productid, status
    FROM distinct_raw_transactions
)
