-- Consecutive versions (by valid_from, version_key) whose tier differs, null-safely.
WITH h AS (SELECT DISTINCT * FROM customer_history),
p AS (
    SELECT *, row_number() OVER w AS pos, lag(risk_tier) OVER w AS prev_tier
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, version_key)
)
SELECT version_key, customer_id, valid_from AS changed_at, prev_tier AS from_tier,
       risk_tier AS to_tier
FROM p WHERE pos > 1 AND prev_tier IS DISTINCT FROM risk_tier
