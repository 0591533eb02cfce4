agg AS (
    SELECT account_type, count(*) AS closed_accounts,
           CAST(min(closed_date - open_date) AS INTEGER) AS min_tenure_days,
           CAST(max(closed_date - open_date) AS INTEGER) AS max_tenure_days,
           CAST(sum(closed_date - open_date) AS HUGEINT) AS total_days
    FROM dim_account WHERE closed_date IS NOT NULL AND open_date IS NOT NULL
    GROUP BY account_type
)
SELECT account_type, closed_accounts, min_tenure_days, max_tenure_days,
       CAST(CAST(sign(total_days) * ((2 * abs(total_days) * 10 + closed_accounts) // (2 * closed_accounts)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS avg_tenure_days
FROM agg
