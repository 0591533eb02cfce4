events AS (
    SELECT received_at,
           CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(timezone('UTC', try_cast(t AS TIMESTAMPTZ)) AS TIMESTAMP)
                WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_strptime(t, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END AS event_time
    FROM (SELECT received_at, regexp_replace(regexp_replace(transactiondate, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS t
          FROM account_transactions) r
),
delays AS (
    SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month,
           epoch_us(CAST(timezone('UTC', received_at) AS TIMESTAMP)) - epoch_us(event_time) AS delay_us
    FROM events
)
SELECT event_month, count(*) AS delivered_rows,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d_rows,
       count(*) FILTER (WHERE delay_us > 30 * 86400000000) AS late_30d_rows,
       CAST(trunc(max(delay_us) / 3600000000) AS BIGINT) AS max_delay_hours
FROM delays GROUP BY event_month
