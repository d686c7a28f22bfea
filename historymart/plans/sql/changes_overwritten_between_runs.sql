-- Inserts/updates followed by another change of the customer in the same window
-- (run, next run], runs being 2024-06-01 02:00 and the extract times.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM customer_cdc) WHERE rn = 1
),
runs AS (SELECT TIMESTAMP '2024-06-01 02:00:00' AS t UNION SELECT DISTINCT extracted_at FROM customer_extracts),
win AS (SELECT t AS lo, lead(t) OVER (ORDER BY t) AS hi FROM runs),
placed AS (
    SELECT d.*, w.lo FROM dedup d JOIN win w ON d.changed_at > w.lo AND d.changed_at <= w.hi
),
nxt AS (
    SELECT *, lead(change_id) OVER (PARTITION BY customer_id, lo ORDER BY change_id) AS superseded_by
    FROM placed
)
SELECT change_id, customer_id, changed_at, risk_tier, superseded_by FROM nxt
WHERE op IN ('insert', 'update') AND superseded_by IS NOT NULL
