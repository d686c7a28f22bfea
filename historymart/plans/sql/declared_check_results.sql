-- Every rule of quality_rules evaluated on the marts built from the distinct history and
-- current loans, and the freshness rule on the customer extracts at 2024-12-02 12:00.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) AS rn
        FROM loans) WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM customer_history),
dim AS (SELECT * FROM hist WHERE valid_to IS NULL),
fct1 AS (
    SELECT l.loan_id, l.customer_id, h.risk_tier AS risk_tier_current
    FROM cur l LEFT JOIN dim h ON l.customer_id = h.customer_id
),
fct2 AS (
    SELECT l.loan_id, l.customer_id, h.risk_tier AS risk_tier_at_origination
    FROM cur l LEFT JOIN hist h
      ON l.customer_id = h.customer_id
     AND l.origination_date >= CAST(h.valid_from AS DATE)
     AND (h.valid_to IS NULL OR l.origination_date < CAST(h.valid_to AS DATE))
),
t1 AS (SELECT risk_tier_current AS risk_tier, count(*) AS n FROM fct1 GROUP BY 1),
t2 AS (SELECT risk_tier_at_origination AS risk_tier, count(*) AS n FROM fct2
       WHERE risk_tier_at_origination IS NOT NULL GROUP BY 1),
report AS (
    SELECT coalesce(t1.risk_tier, t2.risk_tier, 'Deleted / Unresolved') AS risk_tier
    FROM t1 FULL OUTER JOIN t2 ON t1.risk_tier = t2.risk_tier
),
vals AS (
    SELECT 'dim_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v FROM dim
    UNION ALL SELECT 'dim_customers', 'risk_tier', risk_tier FROM dim
    UNION ALL SELECT 'dim_customers_history', 'customer_snapshot_key', version_key FROM hist
    UNION ALL SELECT 'dim_customers_history', 'customer_id', CAST(customer_id AS VARCHAR) FROM hist
    UNION ALL SELECT 'dim_customers_history', 'risk_tier', risk_tier FROM hist
    UNION ALL SELECT 'fct_loans_type1', 'loan_id', CAST(loan_id AS VARCHAR) FROM fct1
    UNION ALL SELECT 'fct_loans_type1', 'customer_id', CAST(customer_id AS VARCHAR) FROM fct1
    UNION ALL SELECT 'fct_loans_type1', 'risk_tier_current', risk_tier_current FROM fct1
    UNION ALL SELECT 'fct_loans_type2', 'loan_id', CAST(loan_id AS VARCHAR) FROM fct2
    UNION ALL SELECT 'fct_loans_type2', 'customer_id', CAST(customer_id AS VARCHAR) FROM fct2
    UNION ALL SELECT 'fct_loans_type2', 'risk_tier_at_origination', risk_tier_at_origination FROM fct2
    UNION ALL SELECT 'report_revenue_misattribution', 'risk_tier', risk_tier FROM report
),
counts AS (SELECT model, column_name, v, count(*) AS n FROM vals GROUP BY 1, 2, 3),
fresh AS (
    SELECT (epoch_us(TIMESTAMP '2024-12-02 12:00:00') - epoch_us(max(synced_at))) // 1000000 AS age
    FROM customer_extracts
),
graded AS (
    SELECT r.rule_id, r.model, r.column_name, r.check_name,
           CASE r.check_name
             WHEN 'unique' THEN (SELECT count(*) FROM counts c WHERE c.model = r.model
                                   AND c.column_name = r.column_name AND c.v IS NOT NULL AND c.n > 1)
             WHEN 'not_null' THEN coalesce((SELECT sum(n) FROM counts c WHERE c.model = r.model
                                   AND c.column_name = r.column_name AND c.v IS NULL), 0)
             WHEN 'accepted_values' THEN (SELECT count(*) FROM counts c WHERE c.model = r.model
                                   AND c.column_name = r.column_name AND c.v IS NOT NULL
                                   AND NOT list_contains(r.accepted_values, c.v))
             WHEN 'freshness' THEN CASE WHEN (SELECT age FROM fresh) IS NULL
                                          OR (SELECT age FROM fresh) > r.warn_after_hours * 3600
                                        THEN 1 ELSE 0 END
           END AS failures,
           CASE WHEN r.check_name = 'freshness' THEN
                CASE WHEN (SELECT age FROM fresh) IS NULL
                       OR (SELECT age FROM fresh) > r.error_after_hours * 3600 THEN 'error'
                     WHEN (SELECT age FROM fresh) > r.warn_after_hours * 3600 THEN 'warn'
                     ELSE 'pass' END
           END AS fresh_status
    FROM quality_rules r
)
SELECT rule_id, model, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       coalesce(fresh_status, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END) AS status
FROM graded
