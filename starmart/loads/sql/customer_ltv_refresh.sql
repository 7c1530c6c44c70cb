SELECT customer_key, customer_id, is_current, fresh::DECIMAL(15, 2) AS lifetime_value,
       fresh IS DISTINCT FROM stored AS changed,
       if(fresh IS DISTINCT FROM stored, TIMESTAMPTZ '2025-05-31 23:00:00+00', updated_at) AS updated_at
FROM (
    SELECT c.*, c.lifetime_value AS stored, if(is_current, coalesce(spend, 0), c.lifetime_value) AS fresh
    FROM dim_customer c
    LEFT JOIN (SELECT customer_key, sum(total_amount) AS spend FROM fact_sales GROUP BY ALL) USING (customer_key)
)
