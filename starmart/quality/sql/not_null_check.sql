WITH required (table_name, names) AS (
    VALUES ('stg_sales_raw', ['transaction_id', 'order_date', 'customer_id', 'product_id', 'location_id',
                              'quantity', 'unit_price', 'total_amount']),
           ('stg_inventory_raw', ['snapshot_date', 'product_id', 'location_id', 'quantity_on_hand']),
           ('stg_web_events', ['event_id', 'event_type', 'event_timestamp']),
           ('stg_customer_changes', ['customer_id', 'name']),
           ('stg_product_updates', ['product_id'])
), delivered (table_name, ingest_seq, content) AS (
    SELECT 'stg_sales_raw', ingest_seq, to_json(s) FROM stg_sales_raw s
    UNION ALL SELECT 'stg_inventory_raw', ingest_seq, to_json(s) FROM stg_inventory_raw s
    UNION ALL SELECT 'stg_web_events', ingest_seq, to_json(s) FROM stg_web_events s
    UNION ALL SELECT 'stg_customer_changes', ingest_seq, to_json(s) FROM stg_customer_changes s
    UNION ALL SELECT 'stg_product_updates', ingest_seq, to_json(s) FROM stg_product_updates s
)
SELECT table_name, column_name, count(ingest_seq) AS row_count,
       count(*) FILTER (json_type(content, '$.' || column_name) = 'NULL') AS null_count,
       min(ingest_seq) FILTER (json_type(content, '$.' || column_name) = 'NULL') AS first_seq
FROM (SELECT table_name, unnest(names) AS column_name FROM required)
LEFT JOIN delivered USING (table_name)
GROUP BY table_name, column_name
