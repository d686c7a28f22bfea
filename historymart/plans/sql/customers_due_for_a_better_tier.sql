-- Customers of the latest extract who have repaid long enough on 2025-07-01 for the next tier.
WITH latest AS (
    SELECT DISTINCT * FROM customer_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts) AND customer_id IS NOT NULL
),
valid AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND updated_at IS NOT NULL),
current_loans AS (
    SELECT DISTINCT * FROM loans QUALIFY rank() OVER (PARTITION BY loan_id ORDER BY synced_at DESC) = 1
),
held AS (
    SELECT customer_id, count(*) AS loans, CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(24, 2)) AS principal,
           min(origination_date) AS since,
           count(*) FILTER (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'defaulted') AS defaults
    FROM current_loans GROUP BY 1
)
SELECT customer_id, risk_tier AS tier_before,
       CASE risk_tier WHEN 'High-Risk' THEN 'Standard' ELSE 'Premium' END AS tier_after, loans, principal
FROM valid JOIN held USING (customer_id)
WHERE defaults = 0 AND ((risk_tier = 'High-Risk' AND since <= DATE '2024-01-01')
                        OR (risk_tier = 'Standard' AND since <= DATE '2022-07-01'))
