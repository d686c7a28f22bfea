-- Per commit day: changes, late ones (lag > 3600 s), worst lag, redelivered rows.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
        FROM customer_cdc) WHERE rn = 1
),
counts AS (SELECT change_id, count(*) AS deliveries FROM customer_cdc GROUP BY 1),
lagged AS (
    SELECT d.change_id, CAST(d.changed_at AS DATE) AS day,
           (epoch_us(d.received_at) - epoch_us(d.changed_at)) // 1000000 AS lag, c.deliveries
    FROM dedup d JOIN counts c USING (change_id)
)
SELECT day, count(*) AS changes, count(*) FILTER (WHERE lag > 3600) AS late,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds, CAST(sum(deliveries - 1) AS BIGINT) AS redelivered
FROM lagged GROUP BY 1
