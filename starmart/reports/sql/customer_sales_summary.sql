WITH bought AS (
    SELECT customer_key, count(*) AS line_count, count(DISTINCT match_key(order_number)) AS orders,
           sum(quantity) AS units, sum(total_amount) AS revenue, max(date) AS latest
    FROM fact_sales
    JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT customer_key, customer_id, name AS customer_name, segment, city, state,
       orders AS total_orders, units::BIGINT AS total_items, revenue::DECIMAL(22, 2) AS total_revenue,
       exact_ratio(revenue, line_count)::DECIMAL(16, 6) AS avg_order_value, latest AS last_order_date,
       (DATE '2025-05-31' - latest)::INTEGER AS days_since_last_order, tier AS discount_tier
FROM bought
JOIN dim_customer USING (customer_key)
JOIN ${tiers} ON coalesce(lifetime_value, 0) >= low AND coalesce(lifetime_value, 0) < high
WHERE is_current
