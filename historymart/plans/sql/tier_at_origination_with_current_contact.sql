-- At-origination facts LEFT JOIN the current dimension for today's name, email and city.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history),
fct2 AS (
    SELECT l.loan_id, l.customer_id, l.principal_amount, h.risk_tier AS risk_tier_at_origination
    FROM cur l
    LEFT JOIN hist h
      ON l.customer_id = h.customer_id
     AND l.origination_date >= CAST(h.valid_from AS DATE)
     AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
)
SELECT f.loan_id, f.customer_id, f.principal_amount, f.risk_tier_at_origination,
       d.full_name AS current_full_name, d.email AS current_email, d.city AS current_city
FROM fct2 f
LEFT JOIN (SELECT * FROM hist WHERE valid_to IS NULL) d ON f.customer_id = d.customer_id
