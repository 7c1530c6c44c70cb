WITH RECURSIVE updates AS MATERIALIZED (
    SELECT u.*, p.product_key, row_number() OVER (PARTITION BY p.product_key ORDER BY ingest_seq) AS turn
    FROM stg_product_updates u
    JOIN dim_product p ON match_key(p.product_id) = match_key(u.product_id)
), replay AS (
    SELECT product_key, 0::BIGINT AS turn, unit_cost, unit_price, discontinue_date, is_active FROM dim_product
    UNION ALL
    SELECT r.product_key, u.turn, coalesce(u.unit_cost, r.unit_cost), coalesce(u.unit_price, r.unit_price),
           coalesce(u.discontinue_date, r.discontinue_date) AS ends,
           if(ends <= DATE '2025-05-31', false, coalesce(u.is_active, r.is_active))
    FROM replay r
    JOIN updates u ON u.product_key = r.product_key AND u.turn = r.turn + 1
)
SELECT product_key, p.product_id, r.unit_cost, r.unit_price, r.is_active, r.discontinue_date,
       r.unit_cost IS DISTINCT FROM p.unit_cost OR r.unit_price IS DISTINCT FROM p.unit_price
           OR r.is_active IS DISTINCT FROM p.is_active
           OR r.discontinue_date IS DISTINCT FROM p.discontinue_date AS changed
FROM replay r
JOIN dim_product p USING (product_key)
QUALIFY turn = max(turn) OVER (PARTITION BY product_key)
