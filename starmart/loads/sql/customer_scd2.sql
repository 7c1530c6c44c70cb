WITH effective AS MATERIALIZED ${effective_changes}
SELECT customer_key, customer_id, version, c.name, c.email, phone, c.segment, lifetime_value, acquisition_channel,
       address_line1, c.city, c.state, country, postal_code, effective_date,
       if(met_key IS NULL, expiry_date, DATE '2025-05-31') AS expiry_date,
       if(met_key IS NULL, is_current, false) AS is_current
FROM dim_customer c
LEFT JOIN effective ON met_key = customer_key AND step = 1
UNION ALL
SELECT (SELECT max(customer_key) FROM dim_customer) + row_number() OVER (ORDER BY ingest_seq),
       customer_id, (version + step)::INTEGER, e.name, e.email, NULL, e.segment, 0, NULL,
       NULL, e.city, e.state, NULL, NULL, DATE '2025-05-31', if(is_last, NULL, DATE '2025-05-31'), is_last
FROM effective e
JOIN dim_customer ON customer_key = met_key
