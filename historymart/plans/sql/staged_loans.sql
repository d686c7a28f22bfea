-- Every raw loan row, seven columns.
SELECT loan_id, customer_id, loan_type, principal_amount, origination_date, status, synced_at
FROM loans
