per_customer AS (
    SELECT customer_id, count(*) FILTER (WHERE is_active = 'Open') AS open_accounts,
           count(*) FILTER (WHERE is_active <> 'Open') AS closed_accounts,
           CAST(sum(balance) FILTER (WHERE is_active = 'Open') AS DECIMAL(25,2)) AS open_balance,
           CAST(sum(balance) AS DECIMAL(25,2)) AS total_balance
    FROM dim_account GROUP BY customer_id
)
SELECT c.customer_id, c.region, CAST(coalesce(p.open_accounts, 0) AS BIGINT) AS open_accounts,
       CAST(coalesce(p.closed_accounts, 0) AS BIGINT) AS closed_accounts,
       coalesce(p.open_balance, CAST(0 AS DECIMAL(25,2))) AS open_balance,
       coalesce(p.total_balance, CAST(0 AS DECIMAL(25,2))) AS total_balance
FROM dim_customer c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
