-- The first 20 at-origination fact rows by loan_id, then version key with NULL first.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history)
SELECT l.customer_id, h.version_key AS customer_snapshot_key,
       h.risk_tier AS risk_tier_at_origination, l.principal_amount, l.loan_id
FROM cur l
LEFT JOIN hist h
  ON l.customer_id = h.customer_id
 AND l.origination_date >= CAST(h.valid_from AS DATE)
 AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
ORDER BY l.loan_id, h.version_key NULLS FIRST
LIMIT 20
