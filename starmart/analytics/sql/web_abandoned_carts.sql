WITH additions AS (
    SELECT ingest_seq, event_timestamp, utc(event_timestamp)::DATE AS day, match_key(customer_id) AS person,
           json_extract_string(doc, '$.product_id') AS wanted
    FROM (SELECT *, CASE WHEN json_valid(event_metadata) THEN event_metadata END AS doc FROM ${distinct_events})
    WHERE event_type = 'add_to_cart' AND json_type(doc, '$.product_id') = 'VARCHAR' AND day <= DATE '2025-05-24'
), people AS (
    SELECT match_key(customer_id) AS person, max(customer_key) AS customer_key FROM dim_customer GROUP BY ALL
), purchases AS (
    SELECT match_key(customer_id) AS person, product_key, date
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_date USING (date_key)
    WHERE quantity > 0
)
SELECT ingest_seq, customer_key, p.product_key, event_timestamp AS added_at, min(b.date) AS bought_later_on
FROM additions a
JOIN people USING (person)
JOIN dim_product p ON match_key(p.product_id) = match_key(wanted)
LEFT JOIN purchases b ON b.person = a.person AND b.product_key = p.product_key AND b.date >= a.day
GROUP BY ingest_seq, customer_key, p.product_key, event_timestamp, a.day
HAVING coalesce(bought_later_on > a.day + 7, true)
