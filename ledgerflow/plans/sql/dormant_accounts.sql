per_account AS (
    SELECT account_id, max(transaction_date) AS last_completed_at,
           max(CASE WHEN transaction_date >= TIMESTAMP '2025-02-01 00:00:00'
                     AND transaction_date < TIMESTAMP '2025-08-01 00:00:00' THEN 1 ELSE 0 END) AS in_window
    FROM completed_fact GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.account_type, a.balance, p.last_completed_at
FROM dim_account a LEFT JOIN per_account p ON a.account_id = p.account_id
WHERE a.closed_date IS NULL AND coalesce(p.in_window, 0) = 0
