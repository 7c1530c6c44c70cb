SELECT sales_key, transaction_id, cost_amount AS old_cost, profit_amount AS old_profit,
       if(restated, fresh_cost, cost_amount)::DECIMAL(12, 2) AS new_cost,
       if(restated, total_amount - fresh_cost, profit_amount)::DECIMAL(12, 2) AS new_profit,
       restated
FROM (
    SELECT f.*, p.unit_cost::DECIMAL(22, 2) * f.quantity AS fresh_cost,
           coalesce(greatest(abs(fresh_cost), abs(total_amount - fresh_cost)) < 10000000000, false) AS restated
    FROM fact_sales f
    LEFT JOIN dim_product p USING (product_key)
    WHERE cost_amount IS NULL OR profit_amount IS NULL OR profit_amount != total_amount - cost_amount
)
