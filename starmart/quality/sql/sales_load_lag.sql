SELECT year, month, count(*) AS line_count,
       count(*) FILTER (date_trunc('month', loaded) > date) AS late_lines,
       sum(if(date_trunc('month', loaded) > date, total_amount, 0))::DECIMAL(22, 2) AS late_revenue,
       avg(loaded - date) AS avg_lag_days, max(loaded - date)::INTEGER AS max_lag_days
FROM (SELECT *, utc(created_at)::DATE AS loaded FROM fact_sales)
JOIN dim_date USING (date_key)
GROUP BY ALL
