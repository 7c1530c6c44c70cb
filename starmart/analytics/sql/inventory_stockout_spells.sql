WITH snapshots AS (
    SELECT product_key, location_key, date, quantity_on_hand - quantity_reserved <= 0 AS is_out,
           row_number() OVER pair AS place, lead(date) OVER pair AS next_date
    FROM fact_inventory
    JOIN dim_date ON date_key = snapshot_date_key
    WINDOW pair AS (PARTITION BY product_key, location_key ORDER BY date)
)
SELECT product_key, location_key, min(date) AS first_date, max(date) AS last_date, count(*) AS snapshots,
       arg_max_null(next_date, date) AS restocked_date
FROM (SELECT *, place - row_number() OVER (PARTITION BY product_key, location_key ORDER BY date) AS spell
      FROM snapshots
      WHERE is_out)
GROUP BY product_key, location_key, spell
