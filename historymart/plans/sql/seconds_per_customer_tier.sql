-- Versions and whole seconds per (customer, tier), open versions up to 2024-06-01 02:00.
WITH h AS (SELECT DISTINCT * FROM customer_history)
SELECT customer_id, risk_tier, count(*) AS versions,
       CAST(sum(greatest(0, (epoch_us(coalesce(valid_to, TIMESTAMP '2024-06-01 02:00:00'))
                              - epoch_us(valid_from)) // 1000000)) AS BIGINT) AS seconds
FROM h GROUP BY 1, 2
