-- The audit records, without their generated id.
SELECT customer_key, 'dim_customer' AS table_name, 'INSERT' AS operation, customer_id AS record_id,
       NULL::VARCHAR AS old_values, to_json(struct_pack(name, email, segment))::VARCHAR AS new_values,
       name AS new_name, email AS new_email, segment AS new_segment,
       'etl' AS user_name, TIMESTAMPTZ '2025-05-31 23:00:00+00' AS logged_at
FROM dim_customer
