-- Age of the newest customer load at 2024-12-02 12:00; warn over 24 h, error over 48 h.
WITH m AS (SELECT max(synced_at) AS max_loaded_at FROM customer_extracts)
SELECT max_loaded_at,
       (epoch_us(TIMESTAMP '2024-12-02 12:00:00') - epoch_us(max_loaded_at)) // 1000000 AS age_seconds,
       CASE WHEN max_loaded_at IS NULL
              OR (epoch_us(TIMESTAMP '2024-12-02 12:00:00') - epoch_us(max_loaded_at)) // 1000000 > 172800
            THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-12-02 12:00:00') - epoch_us(max_loaded_at)) // 1000000 > 86400
            THEN 'warn' ELSE 'pass' END AS status
FROM m
