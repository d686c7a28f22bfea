-- Loans with no version in force on their origination date, with the first reason.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history), fct1 AS (
    SELECT l.*, h.risk_tier AS risk_tier_current
    FROM cur l
    LEFT JOIN (SELECT * FROM hist WHERE valid_to IS NULL) h ON l.customer_id = h.customer_id
),
fct2 AS (
    SELECT l.*, h.risk_tier AS risk_tier_at_origination, h.version_key AS customer_snapshot_key
    FROM cur l
    LEFT JOIN hist h
      ON l.customer_id = h.customer_id
     AND l.origination_date >= CAST(h.valid_from AS DATE)
     AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
),
stats AS (
    SELECT customer_id, min(valid_from) AS first_from,
           count(*) FILTER (WHERE valid_to IS NULL) AS open_n, max(valid_to) AS last_to
    FROM hist GROUP BY 1
)
SELECT f.loan_id, f.customer_id, f.origination_date, f.principal_amount,
       CASE WHEN f.customer_id IS NULL THEN 'no_customer'
            WHEN s.customer_id IS NULL THEN 'unknown_customer'
            WHEN f.origination_date IS NULL THEN 'no_date'
            WHEN f.origination_date < CAST(s.first_from AS DATE) THEN 'before_history'
            WHEN s.open_n = 0 AND f.origination_date >= CAST(s.last_to AS DATE) THEN 'after_close'
            ELSE 'gap' END AS reason
FROM fct2 f LEFT JOIN stats s ON f.customer_id = s.customer_id
WHERE f.customer_snapshot_key IS NULL
