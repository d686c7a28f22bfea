-- Tier texts in the extracts other than exactly Standard, Premium, High-Risk.
SELECT risk_tier AS value, count(*) AS rows FROM customer_extracts
WHERE risk_tier IS NOT NULL AND risk_tier NOT IN ('Standard', 'Premium', 'High-Risk')
GROUP BY 1
