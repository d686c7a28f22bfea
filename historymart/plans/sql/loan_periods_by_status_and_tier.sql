-- Every loan's life, cut where its record or its borrower's tier changes: the state at each
-- instant at which something happens, then the instants that change nothing are left out.
WITH d AS (SELECT DISTINCT loan_id, synced_at, customer_id, principal_amount, status FROM loans),
h AS (SELECT DISTINCT * FROM customer_history),
born AS (SELECT loan_id, min(synced_at) AS born FROM d GROUP BY 1),
borrowers AS (SELECT DISTINCT loan_id, customer_id FROM d),
instants AS (
    SELECT loan_id, synced_at AS t FROM d
    UNION SELECT b.loan_id, h.valid_from FROM borrowers b JOIN h USING (customer_id)
    UNION SELECT b.loan_id, h.valid_to FROM borrowers b JOIN h USING (customer_id) WHERE h.valid_to IS NOT NULL
),
records AS (
    SELECT i.loan_id, i.t, d.customer_id, d.principal_amount, d.status
    FROM instants i JOIN born USING (loan_id) JOIN d ON d.loan_id = i.loan_id AND d.synced_at <= i.t
    WHERE i.t >= born.born
    QUALIFY row_number() OVER (PARTITION BY i.loan_id, i.t ORDER BY d.synced_at DESC) = 1
),
states AS (
    SELECT r.*, h.risk_tier
    FROM records r
    LEFT JOIN h ON h.customer_id = r.customer_id AND h.valid_from <= r.t AND (h.valid_to IS NULL OR h.valid_to > r.t)
    QUALIFY row_number() OVER (PARTITION BY r.loan_id, r.t ORDER BY h.valid_from DESC NULLS LAST,
        h.version_key DESC NULLS LAST, h.full_name DESC NULLS LAST, h.email DESC NULLS LAST, h.city DESC NULLS LAST,
        h.risk_tier DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(t) OVER w IS NULL OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
        OR principal_amount IS DISTINCT FROM lag(principal_amount) OVER w OR status IS DISTINCT FROM lag(status) OVER w
        OR risk_tier IS DISTINCT FROM lag(risk_tier) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY loan_id ORDER BY t)
)
SELECT loan_id, t AS period_start, lead(t) OVER (PARTITION BY loan_id ORDER BY t) AS period_end,
       customer_id, principal_amount, status, risk_tier
FROM marked WHERE changed
