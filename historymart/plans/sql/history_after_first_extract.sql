-- Timestamp-strategy snapshot of the earliest extract onto the stored history, with keys
-- missing from the extract closed at the run time.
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
starts AS (
    SELECT v.customer_id,
           CASE WHEN hd.customer_id IS NULL THEN v.updated_at
                WHEN hd.valid_to IS NULL AND v.updated_at > hd.valid_from THEN v.updated_at
                WHEN hd.valid_to IS NOT NULL THEN greatest(v.updated_at, hd.last_to) END AS start
    FROM valid v LEFT JOIN head hd USING (customer_id)
)
SELECT r.version_key, r.customer_id, r.full_name, r.email, r.city, r.risk_tier, r.member_since,
       r.updated_at, r.synced_at, r.is_deleted, r.valid_from,
       CASE WHEN r.rn = 1 AND r.valid_to IS NULL AND v.updated_at > r.valid_from THEN v.updated_at
            WHEN r.valid_to IS NULL AND k.customer_id IS NULL THEN (SELECT t FROM run)
            ELSE r.valid_to END AS valid_to
FROM ranked r
LEFT JOIN valid v USING (customer_id)
LEFT JOIN k USING (customer_id)
UNION ALL
SELECT md5(CAST(v.customer_id AS VARCHAR) || '|' || strftime(s.start, '%Y-%m-%d %H:%M:%S.%f')) AS version_key,
       v.customer_id, v.full_name, v.email, v.city, v.risk_tier, v.member_since, v.updated_at,
       v.synced_at, v.is_deleted, s.start AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM valid v JOIN starts s USING (customer_id) WHERE s.start IS NOT NULL
