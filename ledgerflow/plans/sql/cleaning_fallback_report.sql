SELECT 'customers' AS table_name, 'dob' AS column_name, count(*) FILTER (WHERE dob_text IS NULL) AS null_input_rows,
       count(*) FILTER (WHERE dob_text IS NOT NULL AND (CASE
            WHEN regexp_full_match(dob_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob_text, '%Y-%m-%d')
            WHEN regexp_full_match(dob_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob_text, '%d/%m/%Y') END) IS NULL) AS fallback_rows
FROM customers_stripped
UNION ALL
SELECT 'customers', 'joindate', count(*) FILTER (WHERE joindate_text IS NULL),
       count(*) FILTER (WHERE joindate_text IS NOT NULL AND (CASE
            WHEN regexp_full_match(joindate_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(joindate_text, '%Y-%m-%d')
            WHEN regexp_full_match(joindate_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(joindate_text, '%d/%m/%Y') END) IS NULL)
FROM customers_stripped
UNION ALL
SELECT 'accounts', 'opendate', count(*) FILTER (WHERE open_text IS NULL),
       count(*) FILTER (WHERE open_text IS NOT NULL AND (CASE
            WHEN regexp_full_match(open_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(open_text, '%Y-%m-%d')
            WHEN regexp_full_match(open_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(open_text, '%d/%m/%Y') END) IS NULL)
FROM accounts_stripped
UNION ALL
SELECT 'accounts', 'closeddate', count(*) FILTER (WHERE closed_text IS NULL),
       count(*) FILTER (WHERE closed_text IS NOT NULL AND (CASE
            WHEN regexp_full_match(closed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(closed_text, '%Y-%m-%d')
            WHEN regexp_full_match(closed_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(closed_text, '%d/%m/%Y') END) IS NULL)
FROM accounts_stripped
UNION ALL
SELECT 'accounts', 'balance', count(*) FILTER (WHERE balance_text IS NULL),
       count(*) FILTER (WHERE balance_text IS NOT NULL AND NOT regexp_full_match(balance_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
FROM accounts_stripped
UNION ALL
SELECT 'account_transactions', 'transactiondate', count(*) FILTER (WHERE date_text IS NULL),
       count(*) FILTER (WHERE date_text IS NOT NULL AND (CASE
            WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_text AS TIMESTAMPTZ)
            WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(date_text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS TIMESTAMPTZ) END) IS NULL)
FROM distinct_raw_transactions
UNION ALL
SELECT 'account_transactions', 'transactionamount', count(*) FILTER (WHERE amount_text IS NULL),
       count(*) FILTER (WHERE amount_text IS NOT NULL AND NOT regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
FROM distinct_raw_transactions
UNION ALL
SELECT 'account_transactions', 'productid', count(*) FILTER (WHERE product_text IS NULL),
       count(*) FILTER (WHERE product_text IS NOT NULL AND NOT regexp_full_match(product_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
FROM distinct_raw_transactions
