-- Default rate per tier at origination, with each loan as known at every quarter's end.
WITH d AS (SELECT DISTINCT * FROM loans),
h AS (SELECT DISTINCT * FROM customer_history),
q AS (SELECT DISTINCT CAST(date_trunc('quarter', synced_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end FROM d),
known AS (
    SELECT q.quarter_end, d.*,
           row_number() OVER (PARTITION BY q.quarter_end, d.loan_id ORDER BY d.synced_at DESC) AS place
    FROM q JOIN d ON CAST(d.synced_at AS DATE) <= q.quarter_end
)
SELECT k.quarter_end, h.risk_tier, count(*) AS loans,
       CAST(sum(coalesce(k.principal_amount, 0)) AS DECIMAL(24, 2)) AS principal,
       CAST(sum(CASE WHEN lower(regexp_replace(k.status, '^\s+|\s+$', '', 'g')) = 'defaulted' THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       sum(CASE WHEN lower(regexp_replace(k.status, '^\s+|\s+$', '', 'g')) = 'defaulted' THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM known k
LEFT JOIN h ON h.customer_id = k.customer_id AND k.origination_date >= CAST(h.valid_from AS DATE)
    AND (h.valid_to IS NULL OR k.origination_date < CAST(h.valid_to AS DATE))
WHERE k.place = 1
GROUP BY 1, 2
