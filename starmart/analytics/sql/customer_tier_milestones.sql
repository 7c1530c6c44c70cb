WITH running AS (
    SELECT customer_id, date, sum(total_amount) OVER so_far AS spend, min(date) OVER so_far AS first_day
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_date USING (date_key)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY date)
)
SELECT customer_id, tier, min(date) AS reached_date, arg_min(spend, date)::DECIMAL(22, 2) AS running_total,
       min(date - first_day)::INTEGER AS days_to_reach
FROM running
JOIN ${tiers} ON spend >= low
WHERE tier != 'BRONZE'
GROUP BY ALL
