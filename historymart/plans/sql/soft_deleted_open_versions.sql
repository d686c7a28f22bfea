-- Open versions whose source row is flagged deleted.
SELECT customer_id, version_key, risk_tier, valid_from
FROM (SELECT DISTINCT * FROM customer_history)
WHERE valid_to IS NULL AND is_deleted = true
