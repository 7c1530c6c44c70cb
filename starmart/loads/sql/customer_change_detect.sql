SELECT ingest_seq, customer_key, changed_columns != '' AS changed, changed_columns
FROM (
    SELECT s.ingest_seq, c.customer_key,
           concat_ws(',',
                     CASE WHEN match_key(s.name) != match_key(c.name) THEN 'name' END,
                     CASE WHEN match_key(s.email) != match_key(c.email) THEN 'email' END,
                     CASE WHEN match_key(s.segment) != match_key(c.segment) THEN 'segment' END,
                     CASE WHEN match_key(s.city) != match_key(c.city) THEN 'city' END,
                     CASE WHEN match_key(s.state) != match_key(c.state) THEN 'state' END) AS changed_columns
    FROM stg_customer_changes s
    LEFT JOIN ${current_customers} c ON c.customer_match = match_key(s.customer_id)
)
