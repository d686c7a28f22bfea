-- Runs of back-to-back versions with equal attributes merged into one version each.
WITH h AS (SELECT DISTINCT * FROM customer_history),
p AS (
    SELECT *,
           row_number() OVER w AS pos,
           lag(valid_to) OVER w AS p_to, lag(full_name) OVER w AS p_name,
           lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
           lag(risk_tier) OVER w AS p_tier, lag(member_since) OVER w AS p_since,
           lag(is_deleted) OVER w AS p_del
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, version_key)
),
g AS (
    SELECT *, sum(CASE WHEN pos = 1 OR p_to IS NULL OR p_to <> valid_from
                        OR p_name IS DISTINCT FROM full_name OR p_email IS DISTINCT FROM email
                        OR p_city IS DISTINCT FROM city OR p_tier IS DISTINCT FROM risk_tier
                        OR p_since IS DISTINCT FROM member_since OR p_del IS DISTINCT FROM is_deleted
                   THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY valid_from, version_key
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM p
)
SELECT arg_min_null(version_key, (valid_from, version_key)) AS version_key, customer_id,
       arg_min_null(full_name, (valid_from, version_key)) AS full_name,
       arg_min_null(email, (valid_from, version_key)) AS email,
       arg_min_null(city, (valid_from, version_key)) AS city,
       arg_min_null(risk_tier, (valid_from, version_key)) AS risk_tier,
       arg_min_null(member_since, (valid_from, version_key)) AS member_since,
       arg_min_null(is_deleted, (valid_from, version_key)) AS is_deleted,
       min(valid_from) AS valid_from,
       arg_max_null(valid_to, (valid_from, version_key)) AS valid_to,
       count(*) AS versions
FROM g GROUP BY customer_id, grp
