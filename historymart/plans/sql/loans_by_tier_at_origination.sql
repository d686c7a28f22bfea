-- Each current loan LEFT JOIN the versions in force on its origination date (day grain).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history)
SELECT l.loan_id, l.customer_id, l.loan_type, l.principal_amount, l.origination_date, l.status,
       h.version_key AS customer_snapshot_key, h.risk_tier AS risk_tier_at_origination,
       h.full_name, h.valid_from, h.valid_to
FROM cur l
LEFT JOIN hist h
  ON l.customer_id = h.customer_id
 AND l.origination_date >= CAST(h.valid_from AS DATE)
 AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
