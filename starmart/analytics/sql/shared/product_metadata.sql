-- The members of each product's metadata; all null unless it is valid JSON.
SELECT product_key, product_id, json_extract(doc, '$.tier') AS tier, json_extract(doc, '$.tags') AS tags,
       CASE WHEN json_type(doc, '$.features') = 'ARRAY' THEN json_array_length(doc, '$.features')
            WHEN json_type(doc, '$.features') = 'OBJECT' THEN len(json_keys(doc, '$.features'))
            WHEN json_exists(doc, '$.features') THEN 1
       END::INTEGER AS feature_count
FROM (SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS doc FROM dim_product)
