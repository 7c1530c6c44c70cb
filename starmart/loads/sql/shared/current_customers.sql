-- The row that a delivered customer id resolves to.
SELECT *, match_key(customer_id) AS customer_match
FROM dim_customer
WHERE is_current
QUALIFY customer_key = max(customer_key) OVER (PARTITION BY match_key(customer_id))
