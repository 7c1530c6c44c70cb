SELECT product_key, product_id, tags::VARCHAR AS tags FROM ${product_metadata}
