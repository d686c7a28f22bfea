-- Top 20 customers by current-loan principal with their current tier.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history),
per AS (
    SELECT customer_id, CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(24,2)) AS principal,
           count(*) AS loans
    FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
),
tier AS (
    SELECT customer_id, arg_max_null(risk_tier, (valid_from, version_key)) AS current_tier
    FROM hist WHERE valid_to IS NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY p.principal DESC, p.customer_id) AS INTEGER) AS rank,
       p.customer_id, p.principal, p.loans, t.current_tier
FROM per p LEFT JOIN tier t USING (customer_id)
ORDER BY p.principal DESC, p.customer_id LIMIT 20
