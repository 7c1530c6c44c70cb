WITH stock AS (
    SELECT product_key, sum(quantity_on_hand - quantity_reserved)::BIGINT AS available,
           sum(reorder_quantity) FILTER (quantity_on_hand - quantity_reserved <= reorder_point) AS due
    FROM fact_inventory
    JOIN dim_date ON date_key = snapshot_date_key
    WHERE date = DATE '2025-05-31'
    GROUP BY ALL
), sold AS (
    SELECT product_key, sum(quantity)::BIGINT AS units
    FROM fact_sales
    JOIN dim_date USING (date_key)
    WHERE date BETWEEN DATE '2025-03-03' AND DATE '2025-05-31'
    GROUP BY ALL
)
SELECT product_id, available, coalesce(units, 0) AS units_sold,
       if(units > 0 AND available IS NOT NULL, 90 * greatest(available, 0) / units, NULL) AS days_of_cover,
       coalesce(due, 0)::BIGINT AS reorder_units
FROM stock
JOIN dim_product USING (product_key)
LEFT JOIN sold USING (product_key)
