WITH sold AS (
    SELECT category, date_trunc('month', date)::DATE AS month_start, sum(total_amount) AS revenue
    FROM fact_sales
    JOIN dim_date USING (date_key)
    JOIN dim_product USING (product_key)
    GROUP BY ALL
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                   FROM sold))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM sold)
), filled AS (
    SELECT g.*, coalesce(s.revenue, 0)::DECIMAL(22, 2) AS revenue
    FROM grid g
    LEFT JOIN sold s ON s.month_start = g.month_start AND s.category IS NOT DISTINCT FROM g.category
)
SELECT *, lag(revenue) OVER months AS previous_revenue, lag(revenue, 12) OVER months AS year_ago_revenue,
       if(previous_revenue > 0, (revenue - previous_revenue) / previous_revenue, NULL) AS month_growth,
       if(year_ago_revenue > 0, (revenue - year_ago_revenue) / year_ago_revenue, NULL) AS year_growth,
       (sum(revenue) OVER (PARTITION BY category, year(month_start)
                           ORDER BY month_start))::DECIMAL(22, 2) AS year_to_date
FROM filled
WINDOW months AS (PARTITION BY category ORDER BY month_start)
