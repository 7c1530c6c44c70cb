SELECT product_key, location_key, date AS snapshot_date, lag(date) OVER pair AS previous_date,
       (date - previous_date)::INTEGER AS days_between,
       quantity_on_hand::BIGINT - lag(quantity_on_hand) OVER pair AS quantity_change,
       (worth - lag(worth) OVER pair)::DECIMAL(16, 2) AS value_change
FROM (SELECT *, unit_cost::DECIMAL(22, 2) * quantity_on_hand AS worth FROM fact_inventory)
JOIN dim_date ON date_key = snapshot_date_key
WINDOW pair AS (PARTITION BY product_key, location_key ORDER BY date)
QUALIFY previous_date IS NOT NULL
