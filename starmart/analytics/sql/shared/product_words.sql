-- The words of each product's name and description, in lower case and without accents.
SELECT *, regexp_extract_all(lower(strip_accents(concat_ws(' ', name, description))), '[\p{L}\p{M}\p{Nd}_]+') AS words
FROM dim_product
