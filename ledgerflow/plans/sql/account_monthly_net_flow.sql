flows AS (
    SELECT account_id, transaction_month_start,
           CAST(sum(CASE WHEN transaction_amount > 0 THEN transaction_amount ELSE 0 END) AS DECIMAL(25,2)) AS inflow,
           CAST(sum(CASE WHEN transaction_amount < 0 THEN transaction_amount ELSE 0 END) AS DECIMAL(25,2)) AS outflow,
           count(*) AS transaction_count
    FROM completed_fact GROUP BY account_id, transaction_month_start
)
SELECT account_id, transaction_month_start, inflow, outflow, CAST(inflow + outflow AS DECIMAL(25,2)) AS net_flow, transaction_count
FROM flows
