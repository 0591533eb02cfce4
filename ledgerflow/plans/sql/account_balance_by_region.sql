agg AS (
    SELECT customer_region, account_type, count(*) AS accounts,
           count(*) FILTER (WHERE is_active = 'Open') AS open_accounts,
           CAST(sum(balance) AS DECIMAL(25,2)) AS total_balance
    FROM dim_account GROUP BY customer_region, account_type
),
scaled AS (SELECT *, CAST(total_balance * 100 AS HUGEINT) AS a FROM agg)
SELECT customer_region, account_type, accounts, open_accounts, total_balance,
       CAST(CAST(sign(a) * ((2 * abs(a) + accounts) // (2 * accounts)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_balance
FROM scaled
