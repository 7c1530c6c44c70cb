WITH changes AS ${storable_changes}, known AS (
    SELECT * FROM dim_customer
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
               + row_number() OVER (ORDER BY ingest_seq) AS customer_key,
           customer_id, name, email, segment, city, state,
           1 AS version, 0 AS lifetime_value, DATE '2025-05-31' AS effective_date, true AS is_current
    FROM changes
    WHERE turn = 1 AND customer_match NOT IN (SELECT match_key(customer_id) FROM dim_customer)
), met AS (
    SELECT * FROM known WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY match_key(customer_id))
), compared AS (
    SELECT s.*, m.customer_key AS met_key,
           to_json([match_key(s.name), match_key(s.email), match_key(s.segment),
                    match_key(s.city), match_key(s.state)]) AS asked,
           to_json([match_key(m.name), match_key(m.email), match_key(m.segment),
                    match_key(m.city), match_key(m.state)]) AS held
    FROM changes s
    JOIN met m ON match_key(m.customer_id) = s.customer_match
), effective AS MATERIALIZED (
    SELECT * FROM compared
    QUALIFY asked != coalesce(lag(asked) OVER (PARTITION BY met_key ORDER BY ingest_seq), held)
), versions AS (
    SELECT *, customer_key IN (SELECT met_key FROM effective) AS replaced FROM known
    UNION ALL BY NAME
    SELECT m.* REPLACE ((SELECT max(customer_key) FROM known) + row_number() OVER (ORDER BY ingest_seq) AS customer_key,
                        (m.version + row_number() OVER own)::INTEGER AS version,
                        e.name AS name, e.email AS email, e.segment AS segment, e.city AS city, e.state AS state,
                        DATE '2025-05-31' AS effective_date, NULL AS expiry_date),
           lead(ingest_seq) OVER own IS NOT NULL AS replaced
    FROM effective e
    JOIN met m ON m.customer_key = e.met_key
    WINDOW own AS (PARTITION BY met_key ORDER BY ingest_seq)
)
SELECT customer_key, customer_id, version, name, email, phone, segment, lifetime_value, acquisition_channel,
       address_line1, city, state, country, postal_code, effective_date,
       if(replaced, DATE '2025-05-31', expiry_date) AS expiry_date, if(replaced, false, is_current) AS is_current
FROM versions
