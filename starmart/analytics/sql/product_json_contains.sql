SELECT product_key, product_id, tags::VARCHAR AS tags, feature_count
FROM ${product_metadata}
WHERE tier::VARCHAR = '"premium"' OR list_contains(json_extract(tier, '$[*]')::VARCHAR[], '"premium"')
