-- Quarantine reasons per (run, key): null_key, null_updated_at, conflicting, repeated.
WITH per AS (
    SELECT extracted_at, customer_id, count(*) AS distinct_rows, sum(c) AS total,
           sum(c - 1) AS repeated, sum(CASE WHEN updated_at IS NULL THEN c ELSE 0 END) AS null_upd
    FROM (SELECT extracted_at, customer_id, updated_at, c FROM (
              SELECT *, count(*) AS c FROM customer_extracts GROUP BY ALL))
    GROUP BY 1, 2
)
SELECT extracted_at, customer_id, 'null_key' AS reason, CAST(total AS BIGINT) AS rows
FROM per WHERE customer_id IS NULL
UNION ALL SELECT extracted_at, customer_id, 'null_updated_at', CAST(null_upd AS BIGINT)
FROM per WHERE null_upd > 0
UNION ALL SELECT extracted_at, customer_id, 'conflicting', CAST(total AS BIGINT)
FROM per WHERE customer_id IS NOT NULL AND distinct_rows > 1
UNION ALL SELECT extracted_at, customer_id, 'repeated', CAST(repeated AS BIGINT)
FROM per WHERE repeated > 0
