SELECT ingest_seq, transaction_id, date_key, customer_key, product_key, location_key,
       quantity, total_amount, cost_amount, profit_amount
FROM ${checked_sales}
WHERE matched AND order_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
