WITH sold AS (
    SELECT product_key, count(*) AS line_count, sum(quantity) AS units, sum(unit_price) AS prices,
           sum(total_amount) AS revenue, sum(profit_amount) AS profit, 100 * sum(profit_amount) AS profit_percent,
           count(DISTINCT customer_key) AS buyers
    FROM fact_sales
    GROUP BY ALL
)
SELECT product_id, name AS product_name, category, brand, units::BIGINT AS units_sold,
       revenue::DECIMAL(22, 2) AS total_revenue, profit::DECIMAL(22, 2) AS total_profit,
       exact_ratio(prices, line_count)::DECIMAL(14, 6) AS avg_selling_price, buyers AS unique_customers,
       exact_ratio(profit_percent, revenue)::DECIMAL(30, 6) AS profit_margin_percent
FROM sold
JOIN dim_product USING (product_key)
WHERE units > 0
