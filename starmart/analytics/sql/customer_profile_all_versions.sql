SELECT profiles.*, tier
FROM (
    SELECT customer_id, arg_max(name, customer_key) AS name, arg_max_null(segment, customer_key) AS segment,
           arg_max(phone, customer_key) AS phone, arg_max(country, customer_key) AS country,
           arg_max(acquisition_channel, customer_key) AS acquisition_channel,
           count(DISTINCT customer_key) AS versions, min(effective_date) AS customer_since,
           count(DISTINCT match_key(order_number)) AS total_orders,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spent
    FROM dim_customer
    LEFT JOIN fact_sales USING (customer_key)
    GROUP BY ALL
) AS profiles
JOIN ${tiers} ON total_spent >= low AND total_spent < high
