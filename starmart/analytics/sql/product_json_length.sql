SELECT product_key, product_id, feature_count FROM ${product_metadata}
