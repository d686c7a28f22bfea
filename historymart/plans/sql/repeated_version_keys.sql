-- Version keys on two or more stored history rows.
SELECT version_key, count(*) AS occurrences FROM customer_history
WHERE version_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
