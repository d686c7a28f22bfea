-- Open rows whose customer has no row at all in the earliest extract.
WITH run AS (SELECT min(extracted_at) AS t FROM customer_extracts),
open_rows AS (SELECT DISTINCT * FROM customer_history WHERE valid_to IS NULL)
SELECT version_key, customer_id, risk_tier, valid_from, (SELECT t FROM run) AS valid_to
FROM open_rows
WHERE customer_id NOT IN (SELECT customer_id FROM customer_extracts
                          WHERE extracted_at = (SELECT t FROM run) AND customer_id IS NOT NULL)
