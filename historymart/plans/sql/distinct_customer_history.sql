-- The distinct rows of the stored history.
SELECT DISTINCT * FROM customer_history
