WITH tagged AS (
    SELECT DISTINCT product_key, json_extract_string(element, '$') AS tag
    FROM (SELECT product_key, unnest(if(json_type(tags) = 'ARRAY', json_extract(tags, '$[*]'), [tags])) AS element
          FROM ${product_metadata})
    WHERE json_type(element) = 'VARCHAR'
)
SELECT tag, count(DISTINCT t.product_key) AS products, count(DISTINCT f.product_key) AS sold_products,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM tagged t
LEFT JOIN fact_sales f ON f.product_key = t.product_key
GROUP BY ALL
