WITH moments AS (
    SELECT range::INTEGER AS loads_done FROM range(3)
), arrivals AS (
    SELECT match_key(transaction_id) AS transaction_match, date_key, customer_key, total_amount, 0 AS batch,
           0 AS ingest_seq
    FROM fact_sales
    UNION ALL
    SELECT transaction_match, date_key, customer_key, total_amount, if(order_date < DATE '2025-05-01', 1, 2), ingest_seq
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL
), facts AS (
    SELECT loads_done,
           first(date_key ORDER BY batch, ingest_seq) AS date_key,
           first(customer_key ORDER BY batch, ingest_seq) AS customer_key,
           last(total_amount ORDER BY batch, ingest_seq) AS amount
    FROM moments
    JOIN arrivals ON batch <= loads_done
    GROUP BY loads_done, transaction_match
), per_customer AS (
    SELECT loads_done, customer_key, count(*) AS line_count, sum(amount) FILTER (date IS NOT NULL) AS revenue,
           coalesce(sum(amount) FILTER (date BETWEEN DATE '2024-11-30' AND DATE '2025-02-27'), 0) AS earlier,
           coalesce(sum(amount) FILTER (date > DATE '2025-02-27'), 0) AS recent
    FROM facts
    LEFT JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT loads_done, coalesce(sum(line_count), 0)::BIGINT AS fact_rows, sum(revenue)::DECIMAL(32, 2) AS view_revenue,
       count(*) FILTER (is_current AND earlier != 0 AND 10 * recent > 11 * earlier) AS growing_customers
FROM moments
LEFT JOIN per_customer USING (loads_done)
LEFT JOIN dim_customer USING (customer_key)
GROUP BY loads_done
