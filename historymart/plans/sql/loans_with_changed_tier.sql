-- Loan pairs (type1 row, type2 row) whose tiers differ, NULL differing from text.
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
)
SELECT a.loan_id, a.customer_id, a.principal_amount, a.origination_date, a.risk_tier_current,
       b.risk_tier_at_origination
FROM fct1 a JOIN fct2 b USING (loan_id)
WHERE a.risk_tier_current IS DISTINCT FROM b.risk_tier_at_origination
