SELECT min(sales_key) AS first_sales_key, arg_min(f.order_number, sales_key) AS order_number,
       arg_min(customer_key, sales_key) AS customer_key, min(date) AS order_date,
       count(*) AS line_count, count(DISTINCT product_key) AS product_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(22, 2) AS order_value, sum(coalesce(discount_amount, 0))::DECIMAL(20, 2) AS discount,
       if(bool_or(profit_amount IS NULL), NULL, sum(profit_amount))::DECIMAL(22, 2) AS profit
FROM fact_sales f
LEFT JOIN dim_date USING (date_key)
WHERE f.order_number IS NOT NULL
GROUP BY match_key(f.order_number)
