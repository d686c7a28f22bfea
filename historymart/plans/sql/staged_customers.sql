-- Newest customer extract without soft-deleted rows (NULL flag dropped too).
SELECT customer_id, full_name, email, city, risk_tier, member_since, updated_at, synced_at,
       is_deleted
FROM customer_extracts
WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts)
  AND is_deleted = false
