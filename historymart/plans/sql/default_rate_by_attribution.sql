-- Loans, defaults and default rate per tier under both attributions.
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
rows AS (
    SELECT 'type1' AS basis, risk_tier_current AS tier, status FROM fct1
    UNION ALL SELECT 'type2', risk_tier_at_origination, status FROM fct2
)
SELECT basis, tier, count(*) AS loans,
       count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'defaulted') AS defaults,
       CAST(count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'defaulted') AS DOUBLE) / count(*) AS default_rate
FROM rows GROUP BY 1, 2
