-- The sales facts after applying the valid lines that the enclosing statement names "taken".
WITH batch AS (
    SELECT * REPLACE (arg_max(quantity, ingest_seq) OVER same AS quantity,
                      arg_max(total_amount, ingest_seq) OVER same AS total_amount)
    FROM taken
    WINDOW same AS (PARTITION BY transaction_match)
    QUALIFY ingest_seq = min(ingest_seq) OVER same
), merged AS (
    SELECT f.* REPLACE (coalesce(b.quantity, f.quantity) AS quantity,
                        coalesce(b.total_amount, f.total_amount) AS total_amount)
    FROM fact_sales f
    LEFT JOIN batch b ON b.transaction_match = match_key(f.transaction_id)
    UNION ALL BY NAME
    SELECT b.*,
           (SELECT coalesce(max(sales_key), 0) FROM fact_sales) + row_number() OVER (ORDER BY ingest_seq) AS sales_key
    FROM batch b
    ANTI JOIN fact_sales f ON b.transaction_match = match_key(f.transaction_id)
)
SELECT transaction_id, sales_key, date_key, customer_key, product_key, location_key, quantity,
       unit_price::DECIMAL(10, 2) AS unit_price,
       discount_amount::DECIMAL(10, 2) AS discount_amount,
       tax_amount::DECIMAL(10, 2) AS tax_amount,
       total_amount::DECIMAL(12, 2) AS total_amount,
       cost_amount::DECIMAL(12, 2) AS cost_amount,
       profit_amount::DECIMAL(12, 2) AS profit_amount,
       order_number, payment_method
FROM merged
