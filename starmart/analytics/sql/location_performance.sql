SELECT *, (rank() OVER (PARTITION BY region ORDER BY revenue DESC))::INTEGER AS region_rank,
       revenue / nullif(sum(revenue) OVER (PARTITION BY region), 0) AS region_share
FROM (
    SELECT location_id, location_type, region, count(DISTINCT match_key(order_number)) AS orders,
           count(DISTINCT customer_key) AS unique_customers,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue, sum(profit_amount)::DECIMAL(22, 2) AS profit
    FROM dim_location
    LEFT JOIN fact_sales USING (location_key)
    GROUP BY ALL
)
