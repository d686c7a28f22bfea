-- Every valid row of the earliest extract as an open version from its updated_at.
WITH h AS (SELECT DISTINCT * FROM customer_history),
run AS (SELECT min(extracted_at) AS t FROM customer_extracts),
ex AS (
    SELECT DISTINCT * EXCLUDE (extracted_at) FROM customer_extracts
    WHERE extracted_at = (SELECT t FROM run) AND customer_id IS NOT NULL
),
k AS (SELECT customer_id, count(*) AS n, count(updated_at) AS nu FROM ex GROUP BY 1),
valid AS (SELECT ex.* FROM ex JOIN k USING (customer_id) WHERE k.n = 1 AND k.nu = 1),
ranked AS (
    SELECT h.*,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY valid_to IS NULL DESC, valid_from DESC, version_key DESC) AS rn,
           max(valid_to) OVER (PARTITION BY customer_id) AS last_to
    FROM h
),
head AS (SELECT * FROM ranked WHERE rn = 1),
starts AS (SELECT customer_id, updated_at AS start FROM valid)
SELECT md5(CAST(v.customer_id AS VARCHAR) || '|' || strftime(s.start, '%Y-%m-%d %H:%M:%S.%f')) AS version_key,
       v.customer_id, v.full_name, v.email, v.city, v.risk_tier, v.member_since, v.updated_at,
       v.synced_at, v.is_deleted, s.start AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM valid v JOIN starts s USING (customer_id) WHERE s.start IS NOT NULL
