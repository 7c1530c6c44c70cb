WITH texts (table_name, ingest_seq, column_name, content, longest) AS (
    SELECT 'stg_sales_raw', ingest_seq, unnest(['transaction_id', 'order_number', 'payment_method']),
           unnest([transaction_id, order_number, payment_method]), unnest([100, 100, 50])
    FROM stg_sales_raw
    UNION ALL
    SELECT 'stg_web_events', ingest_seq,
           unnest(['event_id', 'session_id', 'page_url', 'referrer_url', 'event_type', 'device_type', 'browser', 'os']),
           unnest([event_id, session_id, page_url, referrer_url, event_type, device_type, browser, os]),
           unnest([100, 100, 500, 500, 50, 50, 50, 50])
    FROM stg_web_events
    UNION ALL
    SELECT 'stg_customer_changes', ingest_seq, unnest(['name', 'email', 'city', 'customer_id', 'segment', 'state']),
           unnest([name, email, city, customer_id, segment, state]), unnest([200, 200, 100, 50, 50, 50])
    FROM stg_customer_changes
), amounts (ingest_seq, column_name, amount, too_large) AS (
    SELECT ingest_seq, unnest(['unit_price', 'discount_amount', 'tax_amount', 'total_amount']),
           unnest([unit_price, discount_amount, tax_amount, total_amount]),
           unnest([100000000, 100000000, 100000000, 10000000000])
    FROM stg_sales_raw
)
SELECT table_name, ingest_seq, column_name, 'TOO_LONG' AS problem, length(content)::INTEGER AS text_length
FROM texts
WHERE length(content) > longest
UNION
SELECT 'stg_sales_raw', ingest_seq, column_name, 'OVERFLOW', NULL FROM amounts WHERE abs(amount) >= too_large
UNION
SELECT 'stg_web_events', ingest_seq, 'event_metadata', 'INVALID_JSON', NULL
FROM stg_web_events
WHERE NOT json_valid(event_metadata)
