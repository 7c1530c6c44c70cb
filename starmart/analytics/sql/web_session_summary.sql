SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       arg_max(customer_id, place) AS customer_id,
       arg_min(page_url, place) AS entry_url, arg_max(page_url, place) AS exit_url,
       sum(greatest(duration_seconds, 0))::BIGINT AS active_seconds, bool_or(event_type = 'purchase') AS purchased
FROM (SELECT *, row_number() OVER (ORDER BY event_timestamp, ingest_seq) AS place FROM ${distinct_events})
WHERE session_id IS NOT NULL
GROUP BY ALL
