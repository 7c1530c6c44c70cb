SELECT * EXCLUDE (line_count), exact_ratio(total_revenue, line_count)::DECIMAL(16, 6) AS avg_transaction_value
FROM (
    SELECT year, month, month_name, count(*) AS line_count,
           count(DISTINCT transaction_id) AS transaction_count,
           sum(quantity)::BIGINT AS total_quantity,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
           sum(profit_amount)::DECIMAL(22, 2) AS total_profit,
           count(DISTINCT customer_key) AS unique_customers
    FROM fact_sales
    JOIN dim_date USING (date_key)
    GROUP BY ALL
)
ORDER BY year, month
