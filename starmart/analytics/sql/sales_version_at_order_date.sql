SELECT sales_key, date AS order_date, f.customer_key AS loaded_key, max(v.customer_key) AS valid_key,
       arg_max_null(v.segment, v.customer_key) AS segment,
       coalesce(max(v.customer_key) != f.customer_key, false) AS moved
FROM fact_sales f
JOIN dim_date USING (date_key)
JOIN dim_customer booked ON booked.customer_key = f.customer_key
LEFT JOIN dim_customer v
       ON v.customer_id = booked.customer_id AND v.effective_date <= date AND coalesce(v.expiry_date, 'infinity') > date
GROUP BY sales_key, date, f.customer_key
