-- The misattribution report per (loan_type, tier); NULL loan_type matches NULL loan_type.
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
),
t1 AS (
    SELECT loan_type, risk_tier_current AS risk_tier, sum(principal_amount) AS p, count(*) AS n
    FROM fct1 GROUP BY 1, 2
),
t2 AS (
    SELECT loan_type, risk_tier_at_origination AS risk_tier, sum(principal_amount) AS p,
           count(*) AS n
    FROM fct2 WHERE risk_tier_at_origination IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(t1.loan_type, t2.loan_type) AS loan_type,
       coalesce(t1.risk_tier, t2.risk_tier, 'Deleted / Unresolved') AS risk_tier,
       CAST(coalesce(t1.p, 0) AS DECIMAL(24,2)) AS total_principal_type1,
       CAST(coalesce(t2.p, 0) AS DECIMAL(24,2)) AS total_principal_type2,
       CAST(coalesce(t2.p, 0) - coalesce(t1.p, 0) AS DECIMAL(25,2)) AS misattribution_amount,
       CAST(coalesce(t1.n, 0) AS BIGINT) AS loan_count_type1,
       CAST(coalesce(t2.n, 0) AS BIGINT) AS loan_count_type2
FROM t1 FULL OUTER JOIN t2
  ON t1.risk_tier = t2.risk_tier AND t1.loan_type IS NOT DISTINCT FROM t2.loan_type
