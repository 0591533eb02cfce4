SELECT 'gender' AS column_name, gender AS value, count(*) AS occurrences FROM clean_customers
WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other') GROUP BY gender
UNION ALL SELECT 'status', status, count(*) FROM clean_customers
WHERE status IS NOT NULL AND status NOT IN ('Active', 'Inactive', 'Churned', 'Suspended') GROUP BY status
