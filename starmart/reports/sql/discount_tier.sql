SELECT customer_key, customer_id, lifetime_value, tier
FROM dim_customer
JOIN ${tiers} ON coalesce(lifetime_value, 0) >= low AND coalesce(lifetime_value, 0) < high
