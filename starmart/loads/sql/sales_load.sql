WITH taken AS (
    SELECT *
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL AND order_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
)
SELECT * FROM ${merged_sales}
