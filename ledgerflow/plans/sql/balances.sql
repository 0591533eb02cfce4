-- Core balance history: one readable report per loaded account and day.
balance_rows AS (
    SELECT CAST(accountid AS BIGINT) AS accountid,
           regexp_replace(regexp_replace(balancedate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS day_text,
           regexp_replace(regexp_replace(balance, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS balance_text
    FROM (SELECT DISTINCT accountid, balancedate, balance FROM account_balance_history) r
    WHERE accountid IS NOT NULL
),
balance_typed AS (
    SELECT accountid,
           CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day_text, '%d/%m/%Y') AS DATE) END AS balancedate,
           CASE WHEN regexp_full_match(balance_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(balance_text AS DECIMAL(15,2)) END AS balance
    FROM balance_rows
),
core_balances AS (
    SELECT accountid, balancedate, balance
    FROM (SELECT *, count(*) OVER (PARTITION BY accountid, balancedate) AS same_day FROM balance_typed) b
    WHERE same_day = 1 AND balancedate IS NOT NULL AND balance IS NOT NULL
      AND accountid IN (SELECT accountid FROM core_accounts)
)
