-- Principal and loan count per current tier; NULL tier is its own group.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history),
fct1 AS (
    SELECT l.*, h.risk_tier AS risk_tier_current
    FROM cur l
    LEFT JOIN (SELECT * FROM hist WHERE valid_to IS NULL) h ON l.customer_id = h.customer_id
),
fct2 AS (
    SELECT l.*, h.risk_tier AS risk_tier_at_origination
    FROM cur l
    LEFT JOIN hist h
      ON l.customer_id = h.customer_id
     AND l.origination_date >= CAST(h.valid_from AS DATE)
     AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
)
SELECT risk_tier_current AS risk_tier,
       CAST(sum(principal_amount) AS DECIMAL(24,2)) AS total_principal_type1,
       count(*) AS loan_count_type1
FROM fct1 GROUP BY 1
