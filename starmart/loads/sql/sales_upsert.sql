WITH batch AS (
    SELECT transaction_match, count(*) AS staged_rows,
           arg_min(transaction_id, ingest_seq) AS first_id, arg_min(date_key, ingest_seq) AS first_day,
           arg_max(quantity, ingest_seq) AS new_quantity,
           arg_max(total_amount, ingest_seq)::DECIMAL(12, 2) AS new_total
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL
    GROUP BY ALL
)
SELECT coalesce(transaction_id, first_id) AS transaction_id,
       CASE WHEN sales_key IS NULL THEN 'INSERT'
            WHEN quantity = new_quantity AND total_amount = new_total THEN 'UNCHANGED'
            ELSE 'UPDATE'
       END AS action,
       coalesce(date_key, first_day) AS date_key,
       quantity AS old_quantity, new_quantity, total_amount AS old_total, new_total, staged_rows
FROM batch
LEFT JOIN fact_sales f ON match_key(f.transaction_id) = transaction_match
