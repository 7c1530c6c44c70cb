WITH lines AS (
    SELECT * FROM ${checked_sales} WHERE matched
), runs AS (
    SELECT start_date, last_day(start_date) AS end_date,
           NOT EXISTS (FROM lines WHERE reason IS NOT NULL AND date_trunc('month', order_date) = start_date) AS passed
    FROM (VALUES (DATE '2025-03-01'), (DATE '2025-04-01'), (DATE '2025-05-01')) AS months (start_date)
), taken AS (
    SELECT lines.* FROM lines JOIN runs ON date_trunc('month', order_date) = start_date WHERE passed
), effects AS (
    SELECT month_start AS start_date, sum(weight) AS weight, count_if(inserted) AS inserts,
           sum(added_revenue) AS revenue
    FROM ${applied_lines}
    GROUP BY ALL
)
SELECT start_date, end_date, if(passed, 'SUCCESS', 'FAILED') AS status,
       if(passed, coalesce(weight, 0), NULL)::BIGINT AS rows_loaded,
       ((SELECT count(*) FROM fact_sales) + coalesce(sum(inserts) OVER so_far, 0))::BIGINT AS fact_rows,
       list_sum([(SELECT sum(total_amount) FROM fact_sales), sum(revenue) OVER so_far])::DECIMAL(22, 2) AS fact_revenue,
       count(*) FILTER (passed) OVER so_far AS log_rows
FROM runs
LEFT JOIN effects USING (start_date)
WINDOW so_far AS (ORDER BY start_date)
