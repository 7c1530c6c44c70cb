WITH view_rows (view_name, amount) AS (
    SELECT 'vw_customer_sales_summary', sum(total_amount)
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
    WHERE is_current
    GROUP BY customer_key
    UNION ALL
    SELECT 'vw_product_performance', sum(total_amount)
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY product_key
    HAVING sum(quantity) > 0
    UNION ALL
    SELECT 'vw_monthly_sales_trend', sum(total_amount)
    FROM fact_sales JOIN dim_date USING (date_key)
    GROUP BY year, month, month_name
    UNION ALL
    SELECT 'vw_inventory_status', i.unit_cost::DECIMAL(22, 2) * quantity_on_hand
    FROM fact_inventory i JOIN dim_product USING (product_key) JOIN dim_location USING (location_key)
    WHERE snapshot_date_key IN (SELECT date_key FROM dim_date WHERE date = DATE '2025-05-31')
    UNION ALL
    SELECT 'vw_customer_segmentation', sum(total_amount)
    FROM dim_customer LEFT JOIN fact_sales USING (customer_key)
    WHERE is_current
    GROUP BY customer_key
)
SELECT view_name, count(r.view_name) AS row_count, sum(r.amount)::DECIMAL(32, 2) AS amount
FROM (VALUES ('vw_customer_sales_summary'), ('vw_product_performance'), ('vw_monthly_sales_trend'),
             ('vw_inventory_status'), ('vw_customer_segmentation')) AS names (view_name)
LEFT JOIN view_rows r USING (view_name)
GROUP BY ALL
