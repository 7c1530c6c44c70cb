WITH stock AS (
    SELECT i.*, quantity_on_hand - quantity_reserved AS free, unit_cost::DECIMAL(22, 2) * quantity_on_hand AS worth
    FROM fact_inventory i
    WHERE snapshot_date_key IN (SELECT date_key FROM dim_date WHERE date = DATE '2025-05-31')
)
SELECT product_id, location_id, name AS product_name, category, location_name,
       quantity_on_hand, quantity_reserved, free AS quantity_available, reorder_point,
       if(free <= 0, 'OUT_OF_STOCK', if(free <= reorder_point, 'LOW_STOCK', 'IN_STOCK')) AS stock_status,
       worth::DECIMAL(15, 2) AS inventory_value
FROM stock
JOIN dim_product USING (product_key)
JOIN dim_location USING (location_key)
