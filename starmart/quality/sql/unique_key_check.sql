WITH keyed (table_name, id, parts) AS (
    SELECT 'stg_sales_raw', ingest_seq, [match_key(transaction_id)] FROM stg_sales_raw
    UNION ALL SELECT 'fact_sales', sales_key, [match_key(transaction_id)] FROM fact_sales
    UNION ALL SELECT 'stg_web_events', ingest_seq, [match_key(event_id)] FROM stg_web_events
    UNION ALL SELECT 'stg_inventory_raw', ingest_seq,
                     [snapshot_date::VARCHAR, match_key(product_id), match_key(location_id)] FROM stg_inventory_raw
    UNION ALL SELECT 'fact_inventory', inventory_key,
                     [snapshot_date_key, product_key, location_key]::VARCHAR[] FROM fact_inventory
    UNION ALL SELECT 'dim_customer', customer_key, [match_key(customer_id), version::VARCHAR] FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key, [match_key(product_id)] FROM dim_product
    UNION ALL SELECT 'dim_location', location_key, [match_key(location_id)] FROM dim_location
    UNION ALL SELECT 'dim_date', date_key, [date::VARCHAR] FROM dim_date
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, parts
HAVING count(*) > 1
