WITH lines AS (
    SELECT customer_id, date, total_amount,
           date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_date USING (date_key)
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
