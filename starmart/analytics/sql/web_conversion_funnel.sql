WITH paths AS (
    SELECT first(device_type ORDER BY event_timestamp, ingest_seq) AS device_type,
           string_agg(CASE event_type WHEN 'page_view' THEN 'v' WHEN 'add_to_cart' THEN 'a'
                                      WHEN 'checkout' THEN 'c' WHEN 'purchase' THEN 'p' ELSE '-' END,
                      '' ORDER BY event_timestamp, ingest_seq) AS path
    FROM ${distinct_events}
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT device_type, count(*) AS sessions,
       count(*) FILTER (regexp_matches(path, 'v')) AS viewed,
       count(*) FILTER (regexp_matches(path, 'v.*a')) AS carted,
       count(*) FILTER (regexp_matches(path, 'v.*a.*c')) AS checked_out,
       count(*) FILTER (regexp_matches(path, 'v.*a.*c.*p')) AS purchased,
       purchased / sessions AS conversion
FROM paths
GROUP BY device_type
