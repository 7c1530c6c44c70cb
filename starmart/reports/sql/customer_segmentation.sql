WITH bought AS (
    SELECT customer_key, count(*) AS line_count, count(DISTINCT match_key(order_number)) AS orders,
           sum(total_amount) AS revenue, max(date) AS latest
    FROM fact_sales
    LEFT JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT customer_key, customer_id, name, segment, lifetime_value, tier, trend AS trend_3month,
       coalesce(orders, 0) AS order_count, exact_ratio(revenue, line_count)::DECIMAL(16, 6) AS avg_order_value,
       (DATE '2025-05-31' - latest)::INTEGER AS recency_days, revenue::DECIMAL(22, 2) AS total_spent
FROM dim_customer
JOIN ${customer_trends} USING (customer_key)
LEFT JOIN bought USING (customer_key)
JOIN ${tiers} ON coalesce(lifetime_value, 0) >= low AND coalesce(lifetime_value, 0) < high
WHERE is_current AND months = 3
