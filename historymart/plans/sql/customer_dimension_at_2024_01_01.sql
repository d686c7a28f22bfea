-- Distinct versions in force at 2024-01-01 00:00.
SELECT customer_id, full_name, email, city, risk_tier, member_since, updated_at, valid_from
FROM (SELECT DISTINCT * FROM customer_history)
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to)
