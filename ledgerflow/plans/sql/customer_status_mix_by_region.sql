mix AS (SELECT region, customer_status, count(*) AS customers FROM dim_customer GROUP BY region, customer_status),
shares AS (SELECT *, CAST(customers AS HUGEINT) * 1000 AS a, CAST(sum(customers) OVER (PARTITION BY region) AS HUGEINT) AS b FROM mix)
SELECT region, customer_status, customers,
       CAST(CAST((2 * a + b) // (2 * b) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS share_pct
FROM shares
