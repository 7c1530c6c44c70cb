SELECT CASE WHEN date_key < 20240101 THEN 'p2023'
            WHEN date_key < 20240401 THEN 'p2024_q1'
            WHEN date_key < 20240701 THEN 'p2024_q2'
            WHEN date_key < 20241001 THEN 'p2024_q3'
            WHEN date_key < 20250101 THEN 'p2024_q4'
            ELSE 'p_future'
       END AS range_name,
       count(*) AS row_count, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact_sales
GROUP BY ALL
