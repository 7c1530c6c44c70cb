-- The first delivery of each event that has an id, a type and a time.
SELECT *
FROM stg_web_events
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_key(event_id) ORDER BY ingest_seq) = 1
