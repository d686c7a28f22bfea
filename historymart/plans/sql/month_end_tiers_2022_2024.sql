-- Tier in force at each month end from January 2022 to May 2024 (latest start wins).
WITH h AS (SELECT DISTINCT * FROM customer_history),
m AS (
    SELECT CAST(last_day(d) AS DATE) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) t(d)
)
SELECT h.customer_id, m.month_end, arg_max_null(h.risk_tier, (h.valid_from, h.version_key)) AS risk_tier
FROM h JOIN m
  ON CAST(h.valid_from AS DATE) <= m.month_end
 AND (h.valid_to IS NULL OR m.month_end < CAST(h.valid_to AS DATE))
GROUP BY 1, 2
