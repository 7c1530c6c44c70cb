SELECT transaction_id, customer_id, date AS order_date, total_amount AS amount,
       row_number() OVER (PARTITION BY match_key(customer_id)
                          ORDER BY total_amount DESC, transaction_id) AS purchase_rank
FROM fact_sales
JOIN dim_customer USING (customer_key)
JOIN dim_date USING (date_key)
