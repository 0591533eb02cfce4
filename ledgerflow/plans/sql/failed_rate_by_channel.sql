agg AS (
    SELECT transaction_channel, transaction_year, count(*) AS total_count,
           count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_count
    FROM fact_transactions GROUP BY transaction_channel, transaction_year
)
SELECT transaction_channel, transaction_year, total_count, failed_count,
       CAST(CAST((2 * CAST(failed_count AS HUGEINT) * 10000 + total_count) // (2 * total_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS failed_pct
FROM agg
