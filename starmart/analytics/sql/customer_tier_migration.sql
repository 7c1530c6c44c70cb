WITH valued AS (
    SELECT customer_key, coalesce(lifetime_value, 0) AS stored, coalesce(sum(total_amount), 0) AS fresh
    FROM dim_customer
    LEFT JOIN fact_sales USING (customer_key)
    WHERE is_current
    GROUP BY ALL
)
SELECT was.tier AS old_tier, now.tier AS new_tier, count(*) AS customers,
       sum(stored)::DECIMAL(25, 2) AS stored_value, sum(fresh)::DECIMAL(25, 2) AS fresh_value
FROM valued
JOIN ${tiers} was ON stored >= was.low AND stored < was.high
JOIN ${tiers} now ON fresh >= now.low AND fresh < now.high
GROUP BY ALL
