SELECT year, month, count(*) AS line_count, sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       sum(if(is_current, total_amount, 0))::DECIMAL(22, 2) AS current_revenue,
       sum(if(customer_id IS NOT NULL AND is_current IS NOT TRUE, total_amount, 0))::DECIMAL(22, 2) AS expired_revenue,
       sum(if(customer_id IS NULL, total_amount, 0))::DECIMAL(22, 2) AS unknown_customer_revenue,
       sum(if(product_id IS NULL, total_amount, 0))::DECIMAL(22, 2) AS unknown_product_revenue
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
GROUP BY ALL
