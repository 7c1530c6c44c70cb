WITH days AS (
    SELECT * FROM dim_date WHERE date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
), closing AS (
    SELECT product_key, year * 100 + month AS month, quantity_on_hand * unit_cost::DECIMAL(22, 2) AS worth
    FROM fact_inventory
    JOIN days ON date_key = snapshot_date_key
    QUALIFY date = max(date) OVER (PARTITION BY product_key, location_key, year, days.month)
), stock AS (
    SELECT product_key, count(DISTINCT month) AS months, sum(worth) AS worth FROM closing GROUP BY ALL
), sold AS (
    SELECT product_key, sum(cost_amount) AS cost, sum(profit_amount) AS profit
    FROM fact_sales
    JOIN days USING (date_key)
    GROUP BY ALL
)
SELECT product_id, category,
       coalesce(cost, 0)::DECIMAL(22, 2) AS cost_of_sales, coalesce(profit, 0)::DECIMAL(22, 2) AS gross_profit,
       coalesce(months, 0) AS stocked_months, coalesce(worth, 0) / 12 AS avg_stock_value,
       if(worth > 0, cost_of_sales / avg_stock_value, NULL) AS turnover,
       if(worth > 0, gross_profit / avg_stock_value, NULL) AS margin_return
FROM dim_product
LEFT JOIN sold USING (product_key)
LEFT JOIN stock USING (product_key)
