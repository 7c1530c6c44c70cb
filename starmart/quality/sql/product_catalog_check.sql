WITH flags AS (
    SELECT product_key, product_id,
           is_active AND discontinue_date <= DATE '2025-05-31' AS ACTIVE_PAST_DISCONTINUE_DATE,
           unit_cost IS NULL AS NO_COST,
           unit_price IS NULL AS NO_PRICE,
           unit_price < unit_cost AS PRICE_BELOW_COST,
           category IS NULL AS NO_CATEGORY,
           NOT json_valid(metadata) AS INVALID_METADATA
    FROM dim_product
)
SELECT product_key, product_id, issue
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (product_key, product_id)) INTO NAME issue VALUE applies)
WHERE applies
