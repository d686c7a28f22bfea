-- Each distinct stored version with its recomputed key and whether the stored one matches.
SELECT customer_id, valid_from, version_key,
       md5(CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS computed_key,
       coalesce(version_key = md5(CAST(customer_id AS VARCHAR) || '|'
                                  || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')), false) AS matches
FROM (SELECT DISTINCT * FROM customer_history)
