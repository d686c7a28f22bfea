-- Customers whose tier in force on 2024-01-01 differs from the one on 2024-05-31.
WITH h AS (SELECT DISTINCT * FROM customer_history),
a AS (
    SELECT customer_id, arg_max_null(risk_tier, (valid_from, version_key)) AS tier_a FROM h
    WHERE CAST(valid_from AS DATE) <= DATE '2024-01-01'
      AND (valid_to IS NULL OR DATE '2024-01-01' < CAST(valid_to AS DATE))
    GROUP BY 1
),
b AS (
    SELECT customer_id, arg_max_null(risk_tier, (valid_from, version_key)) AS tier_b FROM h
    WHERE CAST(valid_from AS DATE) <= DATE '2024-05-31'
      AND (valid_to IS NULL OR DATE '2024-05-31' < CAST(valid_to AS DATE))
    GROUP BY 1
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.tier_a, b.tier_b
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.tier_a IS DISTINCT FROM b.tier_b
