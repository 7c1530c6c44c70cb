SELECT arg_min(s.transaction_id, ingest_seq) AS transaction_id, min(ingest_seq) AS first_seq,
       (SELECT coalesce(max(sales_key), 0) FROM fact_sales) + row_number() OVER (ORDER BY min(ingest_seq)) AS sales_key
FROM stg_sales_raw s
ANTI JOIN fact_sales f ON match_key(f.transaction_id) = match_key(s.transaction_id)
WHERE s.transaction_id IS NOT NULL
GROUP BY match_key(s.transaction_id)
