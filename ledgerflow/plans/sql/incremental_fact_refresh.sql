-- Daily arrival batches replayed in date order: a key loads in the first batch
-- where it has exactly one distinct cleaned row and that row breaks no rule.
batch_rows AS (
    SELECT DISTINCT transactionid, accountid, transactiondate, transactionamount, transactiontype,
           transactionchannel, productid, status, CAST(timezone('UTC', received_at) AS DATE) AS batch_date
    FROM parsed_transactions
),
batch_flags AS (
    SELECT b.*,
           count(*) OVER (PARTITION BY transactionid, batch_date) = 1
           AND transactiondate IS NOT NULL AND transactiontype IS NOT NULL AND transactionchannel IS NOT NULL
           AND status IS NOT NULL
           AND coalesce(length(transactiontype) <= 50, true) AND coalesce(length(transactionchannel) <= 50, true)
           AND coalesce(length(status) <= 50, true)
           AND accountid IN (SELECT accountid FROM core_accounts)
           AND productid IN (SELECT productid FROM core_products) AS valid
    FROM batch_rows b
),
first_valid AS (
    SELECT transactionid, min(batch_date) AS load_date FROM batch_flags WHERE valid GROUP BY transactionid
),
loaded AS (
    SELECT b.transactionid, b.accountid, b.transactiondate, b.transactionamount, b.transactiontype, b.transactionchannel,
           b.productid, b.status, b.batch_date
    FROM batch_flags b JOIN first_valid f ON b.transactionid = f.transactionid AND b.batch_date = f.load_date
    WHERE b.valid
)
SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS transaction_month_start,
       count(*) FILTER (WHERE batch_date <= DATE '2025-07-31') AS rows_before,
       count(*) FILTER (WHERE batch_date > DATE '2025-07-31') AS rows_added,
       CAST(sum(transactionamount) AS DECIMAL(25,2)) AS total_amount
FROM loaded GROUP BY 1
