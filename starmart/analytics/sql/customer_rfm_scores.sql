SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2025-05-31' - max(date))::INTEGER AS recency_days,
           count(DISTINCT match_key(order_number)) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS total_spent
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_date USING (date_key)
    WHERE date <= DATE '2025-05-31'
    GROUP BY ALL
)
