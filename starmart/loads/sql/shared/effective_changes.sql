-- The customer changes that open a version, found by replaying each customer's changes one by one.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT *, [match_key(name), match_key(email), match_key(segment), match_key(city), match_key(state)] AS asked
    FROM ${storable_changes}
), replay AS (
    SELECT customer_match, customer_key AS met_key, 0::BIGINT AS turn, false AS took_effect,
           [match_key(name), match_key(email), match_key(segment), match_key(city), match_key(state)] AS held
    FROM ${current_customers}
    UNION ALL
    SELECT r.customer_match, r.met_key, c.turn,
           coalesce(list_bool_or([r.held[i] != c.asked[i] FOR i IN range(1, 6)]), false) AS differs,
           CASE WHEN differs THEN c.asked ELSE r.held END
    FROM replay r
    JOIN changes c ON c.customer_match = r.customer_match AND c.turn = r.turn + 1
)
SELECT met_key, ingest_seq, name, email, segment, city, state,
       row_number() OVER (PARTITION BY met_key ORDER BY ingest_seq) AS step,
       ingest_seq = max(ingest_seq) OVER (PARTITION BY met_key) AS is_last
FROM replay
JOIN changes USING (customer_match, turn)
WHERE took_effect
