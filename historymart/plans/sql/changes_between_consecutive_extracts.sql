-- Per extract after the first: customers inserted, deleted or changed (any of seven
-- columns, null-safe) against the previous extract; valid rows only.
WITH ex AS (SELECT DISTINCT * FROM customer_extracts WHERE customer_id IS NOT NULL),
k AS (SELECT extracted_at, customer_id, count(*) AS n, count(updated_at) AS nu FROM ex GROUP BY 1, 2),
valid AS (SELECT ex.* FROM ex JOIN k USING (extracted_at, customer_id) WHERE n = 1 AND nu = 1),
runs AS (
    SELECT t, lag(t) OVER (ORDER BY t) AS prev
    FROM (SELECT DISTINCT extracted_at AS t FROM customer_extracts)
),
later AS (SELECT v.* FROM valid v JOIN runs r ON v.extracted_at = r.t WHERE r.prev IS NOT NULL),
earlier AS (SELECT v.*, r.t AS next_t FROM valid v JOIN runs r ON v.extracted_at = r.prev)
SELECT coalesce(a.extracted_at, b.next_t) AS extracted_at,
       coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'inserted'
            WHEN a.customer_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS change
FROM later a
FULL OUTER JOIN earlier b ON a.extracted_at = b.next_t AND a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL
   OR a.full_name IS DISTINCT FROM b.full_name OR a.email IS DISTINCT FROM b.email
   OR a.city IS DISTINCT FROM b.city OR a.risk_tier IS DISTINCT FROM b.risk_tier
   OR a.member_since IS DISTINCT FROM b.member_since
   OR a.updated_at IS DISTINCT FROM b.updated_at
   OR a.is_deleted IS DISTINCT FROM b.is_deleted
