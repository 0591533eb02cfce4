firsts AS (
    SELECT transactionid, min(CAST(timezone('UTC', received_at) AS DATE)) AS first_day
    FROM account_transactions WHERE transactionid IS NOT NULL GROUP BY transactionid
),
rows_by_day AS (
    SELECT r.*, CAST(timezone('UTC', r.received_at) AS DATE) AS arrival_date, f.first_day
    FROM account_transactions r LEFT JOIN firsts f ON r.transactionid = f.transactionid
),
distinct_by_day AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM account_transactions) d
    GROUP BY CAST(timezone('UTC', received_at) AS DATE)
)
SELECT r.arrival_date, count(*) AS delivered_rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE r.transactionid IS NULL) AS null_key_rows,
       count(DISTINCT r.transactionid) FILTER (WHERE r.arrival_date = r.first_day) AS first_seen_keys,
       count(*) FILTER (WHERE r.transactionid IS NOT NULL AND r.arrival_date > r.first_day) AS seen_before_rows
FROM rows_by_day r JOIN distinct_by_day d ON r.arrival_date = d.arrival_date
GROUP BY r.arrival_date
