-- Distinct history rows of customers whose latest change (by change_id) is not a delete.
WITH erased AS (
    SELECT customer_id FROM (
        SELECT customer_id, op,
               row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn
        FROM customer_cdc) WHERE rn = 1 AND op = 'delete'
)
SELECT * FROM (SELECT DISTINCT * FROM customer_history)
WHERE customer_id NOT IN (SELECT customer_id FROM erased)
