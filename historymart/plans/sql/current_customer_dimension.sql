-- Open versions of the distinct history rows.
SELECT customer_id, full_name, email, city, risk_tier, member_since, updated_at, valid_from
FROM (SELECT DISTINCT * FROM customer_history)
WHERE valid_to IS NULL
