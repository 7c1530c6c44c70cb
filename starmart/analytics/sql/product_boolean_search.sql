WITH searches (search_id, needed, alternatives, excluded) AS (
    VALUES (1, [], ['smartphone', '5g'], []),
           (2, ['smartphone', '5g'], [], ['refurbished']),
           (3, ['wireless'], ['cafe', 'travel', 'speaker'], ['smartphone', 'router'])
)
SELECT search_id, product_key, name,
       len([word FOR word IN words IF list_contains(needed || alternatives, word)])::INTEGER AS hits
FROM ${product_words}
JOIN searches ON list_has_all(words, needed)
             AND (len(alternatives) = 0 OR list_has_any(words, alternatives))
             AND NOT list_has_any(words, excluded)
