SELECT a.accounttype, count(*) AS transaction_count, CAST(sum(t.transactionamount) AS DECIMAL(25,2)) AS amount_total
FROM core_transactions t JOIN core_accounts a ON t.accountid = a.accountid
WHERE t.status = 'Completed'
GROUP BY a.accounttype
