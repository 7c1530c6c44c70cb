-- The customer changes whose values the dimension can hold, numbered per customer.
SELECT *, match_key(customer_id) AS customer_match,
       row_number() OVER (PARTITION BY match_key(customer_id) ORDER BY ingest_seq) AS turn
FROM stg_customer_changes
WHERE customer_id IS NOT NULL AND name IS NOT NULL
  AND greatest(length(customer_id), length(segment), length(state)) <= 50
  AND greatest(length(name), length(email)) <= 200
  AND coalesce(length(city), 0) <= 100
