WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT match_key(order_number) AS basket, product_key FROM fact_sales WHERE order_number IS NOT NULL)
)
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT basket) FROM members) / (orders_a::DOUBLE * orders_b) AS lift
FROM (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM members a
    JOIN members b ON a.basket = b.basket AND a.product_key < b.product_key
    GROUP BY ALL
)
WHERE pair_orders >= 3
