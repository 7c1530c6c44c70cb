WITH taken AS (
    SELECT *
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL AND order_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
), closed AS (
    SELECT customer_key, customer_id,
           coalesce(sum(total_amount), 0)::DECIMAL(15, 2) AS lifetime_value,
           count(DISTINCT (date_key, product_key)) FILTER (date IS NOT NULL) AS aggregate_rows,
           coalesce(sum(total_amount) FILTER (date IS NOT NULL), 0)::DECIMAL(22, 2) AS aggregate_revenue
    FROM dim_customer
    LEFT JOIN ${merged_sales} USING (customer_key)
    LEFT JOIN dim_date USING (date_key)
    WHERE is_current
    GROUP BY ALL
)
SELECT customer_key, customer_id, lifetime_value, tier, aggregate_rows, aggregate_revenue
FROM closed
JOIN ${tiers} ON lifetime_value >= low AND lifetime_value < high
