-- Each current loan LEFT JOIN its customer's open versions.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history)
SELECT l.loan_id, l.customer_id, l.loan_type, l.principal_amount, l.origination_date, l.status,
       h.risk_tier AS risk_tier_current, h.full_name
FROM cur l
LEFT JOIN (SELECT * FROM hist WHERE valid_to IS NULL) h ON l.customer_id = h.customer_id
