-- Extract rows whose risk tier is NULL.
SELECT extracted_at, customer_id FROM customer_extracts WHERE risk_tier IS NULL
