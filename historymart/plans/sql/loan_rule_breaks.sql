-- Current loans breaking a domain rule, one row per (loan, reason).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), known AS (
    SELECT customer_id FROM customer_history UNION
    SELECT customer_id FROM customer_extracts UNION
    SELECT customer_id FROM customer_cdc
)
SELECT loan_id, 'null_customer' AS reason FROM cur WHERE customer_id IS NULL
UNION ALL SELECT loan_id, 'unknown_customer' FROM cur
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL)
UNION ALL SELECT loan_id, 'null_principal' FROM cur WHERE principal_amount IS NULL
UNION ALL SELECT loan_id, 'non_positive_principal' FROM cur WHERE principal_amount <= 0
UNION ALL SELECT loan_id, 'null_origination_date' FROM cur WHERE origination_date IS NULL
UNION ALL SELECT loan_id, 'bad_loan_type' FROM cur
    WHERE loan_type IS NULL OR loan_type NOT IN ('Personal', 'SMB', 'Home', 'Auto')
UNION ALL SELECT loan_id, 'bad_status' FROM cur
    WHERE status IS NULL OR status NOT IN ('active', 'closed', 'defaulted')
