per_customer AS (
    SELECT c.customer_id, c.age, sum(f.transaction_amount) AS spend
    FROM completed_fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.customer_id, c.age
),
banded AS (
    SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34'
                WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
           count(*) AS active_customers, CAST(sum(spend) AS DECIMAL(25,2)) AS total_spend
    FROM per_customer GROUP BY 1
),
scaled AS (SELECT *, CAST(total_spend * 100 AS HUGEINT) AS a FROM banded)
SELECT age_band, active_customers, total_spend,
       CAST(CAST(sign(a) * ((2 * abs(a) + active_customers) // (2 * active_customers)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_spend_per_customer
FROM scaled
