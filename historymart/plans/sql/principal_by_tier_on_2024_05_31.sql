-- Principal originated up to 2024-05-31 by the tier in force on that day.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history)
SELECT h.risk_tier, CAST(sum(l.principal_amount) AS DECIMAL(24,2)) AS principal, count(*) AS loans
FROM cur l
LEFT JOIN hist h
  ON l.customer_id = h.customer_id
 AND CAST(h.valid_from AS DATE) <= DATE '2024-05-31'
 AND (h.valid_to IS NULL OR DATE '2024-05-31' < CAST(h.valid_to AS DATE))
WHERE l.origination_date <= DATE '2024-05-31'
GROUP BY 1
