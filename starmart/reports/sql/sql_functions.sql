SELECT tier, trend, count(*) AS customers, sum(c.lifetime_value)::DECIMAL(25, 2) AS lifetime_value
FROM dim_customer c
JOIN ${customer_trends} USING (customer_key)
JOIN ${tiers} ON coalesce(c.lifetime_value, 0) >= low AND coalesce(c.lifetime_value, 0) < high
WHERE is_current AND months = 6
GROUP BY ALL
