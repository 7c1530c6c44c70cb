-- Every staged sales line with its lookups, cost, profit and the first rule that it breaks.
SELECT *,
       date_key IS NOT NULL AND customer_key IS NOT NULL
           AND product_key IS NOT NULL AND location_key IS NOT NULL AS matched,
       CASE WHEN quantity <= 0 THEN 'Quantity must be greater than 0'
            WHEN unit_price < 0 THEN 'Unit price cannot be negative'
            WHEN transaction_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
                THEN 'Required value is null'
            WHEN length(transaction_id) > 100 OR length(order_number) > 100 OR length(payment_method) > 50
                OR greatest(abs(unit_price), abs(discount_amount), abs(tax_amount)) >= 100000000
                OR greatest(abs(total_amount), abs(cost_amount), abs(profit_amount)) >= 10000000000
                THEN 'Value does not fit'
       END AS reason
FROM (
    SELECT s.*, match_key(s.transaction_id) AS transaction_match,
           d.date_key, c.customer_key, p.product_key, l.location_key,
           (p.unit_cost::DECIMAL(22, 2) * s.quantity)::DECIMAL(22, 2) AS cost_amount,
           (s.total_amount - p.unit_cost::DECIMAL(22, 2) * s.quantity)::DECIMAL(22, 2) AS profit_amount
    FROM stg_sales_raw s
    LEFT JOIN dim_date d ON d.date = s.order_date
    LEFT JOIN ${current_customers} c ON c.customer_match = match_key(s.customer_id)
    LEFT JOIN dim_product p ON match_key(p.product_id) = match_key(s.product_id)
    LEFT JOIN dim_location l ON match_key(l.location_id) = match_key(s.location_id)
)
