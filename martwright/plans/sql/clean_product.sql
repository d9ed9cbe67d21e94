-- clean_product: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_product_name AS raw, product_name AS clean, product_bad AS bad FROM cleaned
