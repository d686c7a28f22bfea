-- Per extract run and customer: the extract's valid row against the state implied by the
-- stored history (open version) plus the feed up to the run; quarantined keys skipped.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM customer_cdc) WHERE rn = 1
),
runs AS (SELECT DISTINCT extracted_at FROM customer_extracts),
ext_d AS (SELECT DISTINCT * FROM customer_extracts WHERE customer_id IS NOT NULL),
ext_keys AS (
    SELECT extracted_at, customer_id, count(*) AS n, count(updated_at) AS nu
    FROM ext_d GROUP BY 1, 2
),
valid AS (
    SELECT e.extracted_at, e.customer_id, e.risk_tier, e.updated_at FROM ext_d e
    JOIN ext_keys k USING (extracted_at, customer_id) WHERE k.n = 1 AND k.nu = 1
),
quarantined AS (SELECT extracted_at, customer_id FROM ext_keys WHERE n > 1 OR nu < n),
last_change AS (
    SELECT r.extracted_at, d.customer_id,
           arg_max_null({'op': d.op, 'risk_tier': d.risk_tier, 'updated_at': d.updated_at}, d.change_id) AS c
    FROM runs r JOIN dedup d ON d.changed_at <= r.extracted_at
    GROUP BY 1, 2
),
h AS (SELECT DISTINCT * FROM customer_history),
open_v AS (
    SELECT customer_id,
           arg_max_null({'risk_tier': risk_tier, 'updated_at': updated_at}, (valid_from, version_key)) AS s
    FROM h WHERE valid_to IS NULL GROUP BY 1
),
feed AS (
    SELECT extracted_at, customer_id, c.risk_tier AS risk_tier, c.updated_at AS updated_at
    FROM last_change WHERE c.op <> 'delete'
    UNION ALL
    SELECT r.extracted_at, o.customer_id, o.s.risk_tier, o.s.updated_at
    FROM runs r, open_v o
    WHERE NOT EXISTS (SELECT 1 FROM last_change l
                      WHERE l.extracted_at = r.extracted_at AND l.customer_id = o.customer_id)
),
j AS (
    SELECT coalesce(e.extracted_at, f.extracted_at) AS extracted_at,
           coalesce(e.customer_id, f.customer_id) AS customer_id,
           CASE WHEN f.customer_id IS NULL THEN 'missing_in_feed'
                WHEN e.customer_id IS NULL THEN 'missing_in_extract'
                WHEN e.risk_tier IS DISTINCT FROM f.risk_tier
                  OR e.updated_at IS DISTINCT FROM f.updated_at THEN 'different' END AS kind
    FROM valid e FULL OUTER JOIN feed f
      ON e.extracted_at = f.extracted_at AND e.customer_id = f.customer_id
)
SELECT * FROM j
WHERE kind IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quarantined q
                  WHERE q.extracted_at = j.extracted_at AND q.customer_id = j.customer_id)
