-- Each distinct version numbered within its customer by start, key, end and tier.
WITH h AS (SELECT DISTINCT * FROM customer_history)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, version_key,
                               valid_to NULLS LAST, risk_tier NULLS FIRST) AS INTEGER)
           AS version_no,
       risk_tier, valid_from, valid_to
FROM h
