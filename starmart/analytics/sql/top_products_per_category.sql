SELECT year, quarter, category,
       (row_number() OVER (PARTITION BY year, quarter, category
                           ORDER BY sum(total_amount) DESC, product_key))::INTEGER AS position,
       product_id, sum(total_amount)::DECIMAL(22, 2) AS revenue, sum(quantity)::BIGINT AS units
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
GROUP BY year, quarter, category, product_key, product_id
QUALIFY position <= 10
