SELECT ingest_seq, transaction_id, total_amount, date_key IS NULL AS no_date, customer_key IS NULL AS no_customer,
       customer_key IS NULL
           AND EXISTS (FROM dim_customer c
                       WHERE match_key(c.customer_id) = match_key(s.customer_id)) AS customer_expired,
       product_key IS NULL AS no_product, location_key IS NULL AS no_location
FROM ${checked_sales} s
WHERE NOT matched
