SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date,
       year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter,
       month(date)::INTEGER AS month,
       monthname(date) AS month_name,
       weekofyear(date)::INTEGER AS week,
       day(date)::INTEGER AS day_of_month,
       dayofweek(date)::INTEGER + 1 AS day_of_week,
       dayname(date) AS day_name,
       isodow(date) >= 6 AS is_weekend,
       false AS is_holiday,
       (year(date) + (month(date) >= 2)::INTEGER)::INTEGER AS fiscal_year,
       ((month(date) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter
FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2049-12-31', INTERVAL 1 DAY))::DATE AS date)
ANTI JOIN dim_date USING (date)
