-- Per extract run, the rows of keys with exactly one distinct row and an updated_at.
WITH ex AS (SELECT DISTINCT * FROM customer_extracts WHERE customer_id IS NOT NULL),
k AS (SELECT extracted_at, customer_id, count(*) AS n, count(updated_at) AS nu FROM ex GROUP BY 1, 2)
SELECT ex.customer_id, full_name, email, city, risk_tier, member_since, updated_at, synced_at,
       is_deleted, ex.extracted_at
FROM ex JOIN k USING (extracted_at, customer_id) WHERE n = 1 AND nu = 1
