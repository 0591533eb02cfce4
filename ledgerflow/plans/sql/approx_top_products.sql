counts AS (SELECT product_id, count(*) AS n FROM completed_fact GROUP BY product_id)
SELECT product_id, n AS approx_count FROM counts
WHERE n * 100 >= (SELECT count(*) FROM completed_fact)
