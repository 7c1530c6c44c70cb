WITH parsed AS (
    SELECT *, match_key(customer_id) AS person, epoch_us(event_timestamp) AS micros,
           if(json_type(doc, '$.campaign') = 'VARCHAR', json_extract_string(doc, '$.campaign'), NULL) AS campaign,
           if(json_type(doc, '$.order_number') = 'VARCHAR', json_extract_string(doc, '$.order_number'), NULL) AS number
    FROM (SELECT *, CASE WHEN json_valid(event_metadata) THEN event_metadata END AS doc FROM ${distinct_events})
), web_orders AS (
    SELECT match_key(number) AS order_match, person, micros
    FROM parsed
    WHERE event_type = 'purchase' AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_match ORDER BY micros, ingest_seq) = 1
), credited AS (
    SELECT order_match, first(t.campaign ORDER BY t.micros DESC, t.ingest_seq DESC) AS campaign
    FROM web_orders o
    LEFT JOIN parsed t
           ON t.campaign IS NOT NULL AND t.person = o.person
          AND t.micros BETWEEN o.micros - 14 * 86400000000 AND o.micros
    GROUP BY order_match
)
SELECT campaign, count(DISTINCT order_match) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM credited
LEFT JOIN fact_sales ON match_key(order_number) = order_match
GROUP BY ALL
