SELECT (3 - grouping(fiscal_year) - grouping(fiscal_quarter) - grouping(category))::INTEGER AS depth,
       fiscal_year, fiscal_quarter, category, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(22, 2) AS revenue, sum(profit_amount)::DECIMAL(22, 2) AS profit,
       count(DISTINCT match_key(order_number)) AS orders
FROM fact_sales
JOIN dim_date USING (date_key)
LEFT JOIN dim_product USING (product_key)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, category)
HAVING count(*) > 0
