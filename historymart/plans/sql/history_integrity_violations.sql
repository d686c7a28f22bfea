-- Per customer: shared version keys, extra open versions, overlapping pairs of non-empty
-- intervals, inverted intervals, and keys that do not match md5(customer_id|valid_from).
WITH h AS (SELECT DISTINCT * FROM customer_history),
hn AS (SELECT *, row_number() OVER () AS rid FROM h),
dup AS (
    SELECT customer_id, count(*) AS violations
    FROM (SELECT customer_id, version_key FROM h GROUP BY 1, 2 HAVING count(*) > 1)
    GROUP BY 1
),
per AS (
    SELECT customer_id,
           count(*) FILTER (WHERE valid_to IS NULL) - 1 AS several_open,
           count(*) FILTER (WHERE valid_to <= valid_from) AS inverted,
           count(*) FILTER (WHERE version_key IS DISTINCT FROM md5(
               CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')))
               AS key_mismatch
    FROM h GROUP BY 1
),
ov AS (
    SELECT a.customer_id, count(*) AS violations
    FROM hn a JOIN hn b
      ON a.customer_id = b.customer_id AND a.rid < b.rid
     AND (a.valid_to IS NULL OR a.valid_to > a.valid_from)
     AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
     AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
     AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
    GROUP BY 1
)
SELECT * FROM (
    SELECT 'duplicate_key' AS "check", customer_id, CAST(violations AS BIGINT) AS violations FROM dup
    UNION ALL SELECT 'several_open', customer_id, several_open FROM per
    UNION ALL SELECT 'inverted', customer_id, inverted FROM per
    UNION ALL SELECT 'key_mismatch', customer_id, key_mismatch FROM per
    UNION ALL SELECT 'overlap', customer_id, violations FROM ov
) WHERE violations > 0
