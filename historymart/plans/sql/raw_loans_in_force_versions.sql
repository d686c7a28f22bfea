-- Inner point-in-time join of every raw loan row to the distinct history rows.
WITH hist AS (SELECT DISTINCT * FROM customer_history)
SELECT l.loan_id, l.principal_amount, h.risk_tier, h.valid_from, h.valid_to
FROM loans l
JOIN hist h
  ON l.customer_id = h.customer_id
 AND l.origination_date >= CAST(h.valid_from AS DATE)
 AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
