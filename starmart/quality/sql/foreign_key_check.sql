WITH declared (table_name, column_name, kind) AS (
    VALUES ('fact_sales', 'date_key', 'date key'), ('fact_sales', 'customer_key', 'customer key'),
           ('fact_sales', 'product_key', 'product'), ('fact_sales', 'location_key', 'location'),
           ('fact_inventory', 'snapshot_date_key', 'date key'), ('fact_inventory', 'product_key', 'product'),
           ('fact_inventory', 'location_key', 'location'),
           ('stg_web_events', 'event_timestamp', 'day'), ('stg_web_events', 'customer_id', 'customer id')
), used (table_name, column_name, content) AS (
    SELECT 'fact_sales', unnest(['date_key', 'customer_key', 'product_key', 'location_key']),
           unnest([date_key, customer_key, product_key, location_key]::VARCHAR[])
    FROM fact_sales
    UNION ALL
    SELECT 'fact_inventory', unnest(['snapshot_date_key', 'product_key', 'location_key']),
           unnest([snapshot_date_key, product_key, location_key]::VARCHAR[])
    FROM fact_inventory
    UNION ALL
    SELECT 'stg_web_events', unnest(['event_timestamp', 'customer_id']),
           unnest([utc(event_timestamp)::DATE::VARCHAR, match_key(customer_id)])
    FROM stg_web_events
), known (kind, content) AS (
    SELECT 'date key', date_key::VARCHAR FROM dim_date
    UNION SELECT 'day', date::VARCHAR FROM dim_date
    UNION SELECT 'customer key', customer_key::VARCHAR FROM dim_customer
    UNION SELECT 'customer id', match_key(customer_id) FROM dim_customer
    UNION SELECT 'product', product_key::VARCHAR FROM dim_product
    UNION SELECT 'location', location_key::VARCHAR FROM dim_location
)
SELECT table_name, column_name, count(u.content) AS checked_rows,
       count(u.content) FILTER (k.content IS NULL) AS orphan_rows,
       count(DISTINCT u.content) FILTER (k.content IS NULL) AS orphan_values
FROM declared d
LEFT JOIN used u USING (table_name, column_name)
LEFT JOIN known k ON k.kind = d.kind AND k.content = u.content
GROUP BY table_name, column_name
