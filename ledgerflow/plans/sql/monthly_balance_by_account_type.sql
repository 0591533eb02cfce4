-- Every account looked up at every month's end.
month_ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(balancedate)), date_trunc('month', max(balancedate)),
                                        INTERVAL 1 MONTH)) AS m FROM core_balances)
),
held AS (
    SELECT a.account_type, m.month_end, a.account_id, arg_max(b.balance, b.balancedate) AS balance
    FROM month_ends m
    JOIN core_balances b ON b.balancedate <= m.month_end
    JOIN dim_account a ON a.account_id = b.accountid
    WHERE a.closed_date IS NULL OR a.closed_date > m.month_end
    GROUP BY ALL
)
SELECT account_type, month_end, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(25,2)) AS total_balance
FROM held GROUP BY account_type, month_end
