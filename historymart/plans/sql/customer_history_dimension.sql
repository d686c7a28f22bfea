-- Every distinct history row with the surrogate key exposed, loader columns dropped.
SELECT version_key AS customer_snapshot_key, customer_id, full_name, email, city, risk_tier,
       member_since, updated_at, valid_from, valid_to
FROM (SELECT DISTINCT * FROM customer_history)
