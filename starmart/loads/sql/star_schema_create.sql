SELECT 'dim_date' AS table_name, 14 AS column_count, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', 19, count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', 19, count(*) FROM dim_product
UNION ALL SELECT 'dim_location', 17, count(*) FROM dim_location
UNION ALL SELECT 'fact_sales', 17, count(*) FROM fact_sales
UNION ALL SELECT 'fact_inventory', 13, count(*) FROM fact_inventory
UNION ALL SELECT 'fact_web_events', 16, 0
UNION ALL SELECT 'audit_log', 8, 0
