-- Consecutive version pairs counted by (year of the later start, from tier, to tier).
WITH h AS (SELECT DISTINCT * FROM customer_history),
p AS (
    SELECT *, row_number() OVER w AS pos, lag(risk_tier) OVER w AS prev_tier
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, version_key)
)
SELECT CAST(year(valid_from) AS INTEGER) AS year, prev_tier AS from_tier, risk_tier AS to_tier,
       count(*) AS transitions
FROM p WHERE pos > 1 GROUP BY 1, 2, 3
