WITH counts AS (
    SELECT d.date_key AS snapshot_date_key, p.product_key, l.location_key, s.*
    FROM stg_inventory_raw s
    JOIN dim_date d ON d.date = s.snapshot_date
    JOIN dim_product p ON match_key(p.product_id) = match_key(s.product_id)
    JOIN dim_location l ON match_key(l.location_id) = match_key(s.location_id)
    WHERE quantity_on_hand IS NOT NULL
      AND coalesce(quantity_on_hand::BIGINT - quantity_reserved, 0) BETWEEN -2147483648 AND 2147483647
      AND coalesce(abs(s.unit_cost::DECIMAL(22, 2) * quantity_on_hand), 0) < 10000000000000
    QUALIFY row_number() OVER (PARTITION BY d.date_key, p.product_key, l.location_key ORDER BY ingest_seq DESC) = 1
), snapshots AS (
    SELECT * FROM fact_inventory ANTI JOIN counts USING (snapshot_date_key, product_key, location_key)
    UNION ALL BY NAME
    SELECT c.*,
           coalesce(f.inventory_key,
                    (SELECT coalesce(max(inventory_key), 0) FROM fact_inventory)
                        + row_number() OVER (PARTITION BY f.inventory_key ORDER BY ingest_seq)) AS inventory_key
    FROM counts c
    LEFT JOIN fact_inventory f USING (snapshot_date_key, product_key, location_key)
)
SELECT snapshot_date_key, product_key, location_key, inventory_key, quantity_on_hand, quantity_reserved,
       quantity_on_hand - quantity_reserved AS quantity_available, reorder_point, reorder_quantity, unit_cost,
       (unit_cost::DECIMAL(22, 2) * quantity_on_hand)::DECIMAL(15, 2) AS inventory_value, last_count_date
FROM snapshots
