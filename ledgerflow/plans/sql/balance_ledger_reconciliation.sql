periods AS (
    SELECT accountid AS account_id, lag(balancedate) OVER w AS period_start, balancedate AS period_end,
           balance - lag(balance) OVER w AS reported_change
    FROM core_balances WINDOW w AS (PARTITION BY accountid ORDER BY balancedate)
),
explained AS (
    SELECT p.account_id, p.period_start, p.period_end, p.reported_change, coalesce(sum(f.transaction_amount), 0) AS ledger_change
    FROM periods p LEFT JOIN completed_fact f
      ON f.account_id = p.account_id AND CAST(f.transaction_date AS DATE) > p.period_start
     AND CAST(f.transaction_date AS DATE) <= p.period_end
    WHERE p.period_start IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, period_start, period_end, CAST(reported_change AS DECIMAL(25,2)) AS reported_change,
       CAST(ledger_change AS DECIMAL(25,2)) AS ledger_change,
       CAST(reported_change - ledger_change AS DECIMAL(25,2)) AS difference
FROM explained WHERE reported_change <> ledger_change
