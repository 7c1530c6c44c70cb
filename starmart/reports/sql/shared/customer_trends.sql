-- The trend of every customer version over periods of 1, 3, 6 and 12 months.
WITH periods AS (
    SELECT customer_key, unnest([1, 3, 6, 12]) AS months FROM dim_customer
), totals AS (
    SELECT customer_key, months,
           coalesce(sum(total_amount) FILTER (date >= DATE '2025-05-31' - to_months(months)), 0) AS recent,
           coalesce(sum(total_amount) FILTER (date >= DATE '2025-05-31' - to_months(2 * months)), 0)
               - recent AS previous
    FROM periods
    LEFT JOIN (fact_sales JOIN dim_date USING (date_key)) USING (customer_key)
    GROUP BY customer_key, months
)
SELECT customer_key, months, recent::DECIMAL(15, 2) AS current_total, previous::DECIMAL(15, 2) AS previous_total,
       CASE WHEN previous = 0 THEN 'NEW'
            WHEN 10 * recent > 11 * previous THEN 'GROWING'
            WHEN 10 * recent < 9 * previous THEN 'DECLINING'
            ELSE 'STABLE'
       END AS trend
FROM totals
