mix AS (
    SELECT transaction_type, transaction_month_start, count(*) AS transaction_count,
           CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS amount_total
    FROM completed_fact GROUP BY transaction_type, transaction_month_start
),
shares AS (
    SELECT *, CAST(transaction_count AS HUGEINT) * 10000 AS a,
           CAST(sum(transaction_count) OVER (PARTITION BY transaction_month_start) AS HUGEINT) AS b
    FROM mix
)
SELECT transaction_type, transaction_month_start, transaction_count, amount_total,
       CAST(CAST((2 * a + b) // (2 * b) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_of_count_pct
FROM shares
