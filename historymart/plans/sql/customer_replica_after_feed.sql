-- Newest extract's valid rows with later changes applied: the last change by change_id
-- decides (upsert sets the row, delete removes it).
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM customer_cdc) WHERE rn = 1
),
latest AS (SELECT max(extracted_at) AS t FROM customer_extracts),
ext AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM customer_extracts
        WHERE extracted_at = (SELECT t FROM latest) AND customer_id IS NOT NULL),
valid AS (
    SELECT * FROM ext WHERE customer_id IN (
        SELECT customer_id FROM ext GROUP BY 1 HAVING count(*) = 1)
      AND updated_at IS NOT NULL
),
last_change AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn
        FROM dedup WHERE changed_at > (SELECT t FROM latest)) WHERE rn = 1
)
SELECT customer_id, full_name, email, city, risk_tier, member_since, updated_at, is_deleted
FROM valid WHERE customer_id NOT IN (SELECT customer_id FROM last_change)
UNION ALL
SELECT customer_id, full_name, email, city, risk_tier, member_since, updated_at, is_deleted
FROM last_change WHERE op IN ('insert', 'update')
