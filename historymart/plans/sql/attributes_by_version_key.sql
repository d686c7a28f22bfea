-- At-origination facts with a version key, joined to the history through that key.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history),
fct2 AS (
    SELECT l.loan_id, h.version_key AS customer_snapshot_key
    FROM cur l
    JOIN hist h
      ON l.customer_id = h.customer_id
     AND l.origination_date >= CAST(h.valid_from AS DATE)
     AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
)
SELECT f.loan_id, f.customer_snapshot_key, h.risk_tier, h.city, h.valid_from
FROM fct2 f JOIN hist h ON f.customer_snapshot_key = h.version_key
