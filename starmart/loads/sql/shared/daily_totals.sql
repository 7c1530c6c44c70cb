-- The daily aggregate of the sales that the enclosing statement names "lines".
SELECT * EXCLUDE (line_count), exact_ratio(total_revenue, line_count)::DECIMAL(16, 6) AS avg_order_value
FROM (
    SELECT date_key, customer_key, product_key,
           sum(quantity)::BIGINT AS total_quantity,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
           sum(cost_amount)::DECIMAL(22, 2) AS total_cost,
           sum(profit_amount)::DECIMAL(22, 2) AS total_profit,
           count(DISTINCT match_key(order_number)) AS order_count,
           count(*) AS line_count
    FROM lines
    SEMI JOIN dim_date USING (date_key)
    GROUP BY ALL
)
