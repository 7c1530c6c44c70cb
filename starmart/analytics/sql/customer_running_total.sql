SELECT transaction_id, customer_id, date AS order_date, total_amount AS amount,
       (sum(total_amount) OVER (PARTITION BY match_key(customer_id) ORDER BY date))::DECIMAL(22, 2) AS running_total
FROM fact_sales
JOIN dim_customer USING (customer_key)
JOIN dim_date USING (date_key)
