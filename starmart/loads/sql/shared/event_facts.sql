-- The web event facts, without their generated key.
SELECT event_id, d.date_key, c.customer_key, event_type, page_url, referrer_url, session_id, device_type,
       browser, os, duration_seconds, scroll_depth_percent, event_metadata, event_timestamp
FROM stg_web_events e
JOIN dim_date d ON d.date = utc(event_timestamp)::DATE
LEFT JOIN ${current_customers} c ON c.customer_match = match_key(e.customer_id)
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
  AND coalesce(json_valid(event_metadata), true)
  AND greatest(length(event_id), length(session_id)) <= 100
  AND greatest(length(page_url), length(referrer_url), 0) <= 500
  AND greatest(length(event_type), length(device_type), length(browser), length(os)) <= 50
QUALIFY row_number() OVER (PARTITION BY match_key(event_id) ORDER BY ingest_seq) = 1
