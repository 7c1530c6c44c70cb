WITH lines AS (SELECT * FROM fact_sales)
SELECT * FROM ${daily_totals}
