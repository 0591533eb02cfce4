SELECT table_name, rule, column_name, count(*) AS quarantined_rows, count(DISTINCT row_key) AS distinct_keys
FROM quarantine GROUP BY table_name, rule, column_name
