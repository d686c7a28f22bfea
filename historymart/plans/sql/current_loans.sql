-- Current loans: per loan_id the delivery with the greatest synced_at.
SELECT loan_id, customer_id, loan_type, principal_amount, origination_date, status, synced_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
    FROM loans
)
WHERE rn = 1
