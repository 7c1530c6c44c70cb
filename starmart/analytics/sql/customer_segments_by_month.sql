WITH month_ends AS (
    SELECT date AS month_end, date_trunc('month', date)::DATE - 1 AS month_before
    FROM dim_date
    WHERE date = last_day(date) AND date <= DATE '2025-05-31'
), standing AS (
    SELECT day, customer_id, arg_max_null(segment, customer_key) AS segment
    FROM (SELECT month_end AS day FROM month_ends UNION SELECT month_before FROM month_ends)
    JOIN dim_customer ON effective_date <= day AND coalesce(expiry_date, 'infinity') > day
    GROUP BY ALL
)
SELECT month_end, now.segment, count(*) AS customers,
       count(*) FILTER (was.customer_id IS NULL OR was.segment IS DISTINCT FROM now.segment) AS entered
FROM month_ends
JOIN standing now ON now.day = month_end
LEFT JOIN standing was ON was.day = month_before AND was.customer_id = now.customer_id
GROUP BY month_end, now.segment
