-- The audit records, without their generated id.
SELECT ingest_seq, customer_key, 'dim_customer' AS table_name, 'UPDATE' AS operation, record_id, 'etl' AS user_name,
       to_json(was)::VARCHAR AS old_values, to_json(now)::VARCHAR AS new_values,
       was.name AS old_name, was.email AS old_email, was.segment AS old_segment,
       now.name AS new_name, now.email AS new_email, now.segment AS new_segment
FROM (
    SELECT ingest_seq, customer_key, c.customer_id AS record_id, struct_pack(s.name, s.email, s.segment) AS now,
           coalesce(lag(now) OVER (PARTITION BY customer_key ORDER BY ingest_seq),
                    struct_pack(c.name, c.email, c.segment)) AS was
    FROM ${storable_changes} s
    JOIN dim_customer c ON c.is_current AND match_key(c.customer_id) = s.customer_match
)
