WITH new_products AS (
    SELECT n.*
    FROM stg_new_products n
    ANTI JOIN dim_product p ON match_key(p.product_id) = match_key(n.product_id)
    WHERE length(product_id) <= 50 AND length(sku) <= 100 AND length(name) <= 300
      AND greatest(length(category), length(subcategory), length(brand), length(dimensions), 0) <= 100
      AND greatest(length(supplier), 0) <= 200
      AND greatest(abs(unit_cost), abs(unit_price), abs(weight), 0) < 100000000
      AND greatest(abs(margin_percent), 0) < 1000
    QUALIFY row_number() OVER (PARTITION BY match_key(product_id) ORDER BY ingest_seq) = 1
), new_locations AS (
    SELECT n.*
    FROM stg_new_locations n
    ANTI JOIN dim_location l ON match_key(l.location_id) = match_key(n.location_id)
    WHERE length(location_id) <= 50 AND length(location_name) <= 200
      AND greatest(length(location_type), length(state), length(country), length(timezone), 0) <= 50
      AND greatest(length(city), length(region), 0) <= 100
      AND greatest(length(address_line1), 0) <= 200 AND greatest(length(postal_code), 0) <= 20
      AND greatest(abs(latitude), 0) < 100 AND greatest(abs(longitude), 0) < 1000
    QUALIFY row_number() OVER (PARTITION BY match_key(location_id) ORDER BY ingest_seq) = 1
), members AS (
    SELECT * FROM dim_product
    UNION ALL BY NAME
    SELECT * FROM dim_location
    UNION ALL BY NAME
    SELECT *, true AS is_active, TIMESTAMPTZ '2025-05-31 23:00:00+00' AS created_at, created_at AS updated_at,
           (SELECT coalesce(max(product_key), 0) FROM dim_product)
               + row_number() OVER (ORDER BY ingest_seq) AS product_key
    FROM new_products
    UNION ALL BY NAME
    SELECT *, true AS is_active, TIMESTAMPTZ '2025-05-31 23:00:00+00' AS created_at,
           (SELECT coalesce(max(location_key), 0) FROM dim_location)
               + row_number() OVER (ORDER BY ingest_seq) AS location_key
    FROM new_locations
)
SELECT if(product_id IS NULL, 'dim_location', 'dim_product') AS table_name,
       coalesce(product_id, location_id) AS member_id, coalesce(product_key, location_key) AS member_key,
       coalesce(name, location_name) AS name, coalesce(category, location_type) AS kind, sku,
       unit_cost::DECIMAL(10, 2) AS unit_cost, unit_price::DECIMAL(10, 2) AS unit_price,
       latitude::DECIMAL(10, 8) AS latitude, longitude::DECIMAL(11, 8) AS longitude,
       coalesce(discontinue_date, closed_date) AS end_date, is_active, created_at, updated_at
FROM members
