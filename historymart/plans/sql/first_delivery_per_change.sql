-- One row per change_id: the earliest delivery.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM customer_cdc) WHERE rn = 1
)
SELECT * FROM dedup
