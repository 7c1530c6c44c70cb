SELECT year, month, location_id, count(*) AS products, sum(quantity_on_hand)::BIGINT AS units,
       sum(unit_cost::DECIMAL(22, 2) * quantity_on_hand)::DECIMAL(25, 2) AS stock_value,
       count(*) - count(unit_cost) AS uncosted_products
FROM (
    SELECT *
    FROM fact_inventory
    JOIN dim_date ON date_key = snapshot_date_key
    QUALIFY date = max(date) OVER (PARTITION BY year, month, location_key, product_key)
)
JOIN dim_location USING (location_key)
GROUP BY ALL
