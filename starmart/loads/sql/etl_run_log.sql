WITH runs (month_start, start_time) AS (
    VALUES (DATE '2025-04-01', TIMESTAMPTZ '2025-04-30 23:00:00+00'),
           (DATE '2025-05-01', TIMESTAMPTZ '2025-05-31 23:00:00+00')
), taken AS (
    SELECT *
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL AND order_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31'
)
SELECT 'load_sales' AS process_name, start_time, coalesce(sum(weight), 0)::BIGINT AS rows_processed, 'SUCCESS' AS status
FROM runs
LEFT JOIN ${applied_lines} USING (month_start)
GROUP BY start_time
