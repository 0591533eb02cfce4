gone_customers AS (SELECT customerid FROM core_customers WHERE status = 'Churned'),
gone_accounts AS (SELECT accountid FROM core_accounts WHERE customerid IN (SELECT customerid FROM gone_customers)),
gone_transactions AS (SELECT transactionid FROM core_transactions WHERE accountid IN (SELECT accountid FROM gone_accounts))
SELECT 'customers' AS table_name, (SELECT count(*) FROM core_customers) AS rows_before,
       (SELECT count(*) FROM gone_customers) AS rows_deleted,
       (SELECT count(*) FROM core_customers) - (SELECT count(*) FROM gone_customers) AS rows_after
UNION ALL SELECT 'accounts', (SELECT count(*) FROM core_accounts), (SELECT count(*) FROM gone_accounts),
       (SELECT count(*) FROM core_accounts) - (SELECT count(*) FROM gone_accounts)
UNION ALL SELECT 'account_transactions', (SELECT count(*) FROM core_transactions), (SELECT count(*) FROM gone_transactions),
       (SELECT count(*) FROM core_transactions) - (SELECT count(*) FROM gone_transactions)
