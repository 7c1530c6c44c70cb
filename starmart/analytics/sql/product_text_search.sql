SELECT product_key, product_id, name, description FROM ${product_words} WHERE list_contains(words, 'smartphone')
