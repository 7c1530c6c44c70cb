WITH ordered AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date, customer_key) AS next_start
    FROM dim_customer
), flags AS (
    SELECT customer_id, count(*) AS versions,
           count(*) FILTER (is_current) = 0 AS NO_CURRENT,
           count(*) FILTER (is_current) > 1 AS MANY_CURRENT,
           list_sort(list(coalesce(version, 0))) != range(1, count(*) + 1) AS VERSION_GAP,
           count(*) FILTER (expiry_date < next_start) > 0 AS DATE_GAP,
           count(next_start) FILTER (expiry_date IS NULL OR expiry_date > next_start) > 0 AS DATE_OVERLAP
    FROM ordered
    GROUP BY customer_id
)
SELECT customer_id, issue, versions
FROM flags UNPIVOT (applies FOR issue IN (NO_CURRENT, MANY_CURRENT, VERSION_GAP, DATE_GAP, DATE_OVERLAP))
WHERE applies
