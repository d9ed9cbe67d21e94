-- clean_price: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_price AS raw, price AS clean, p_bad AS bad FROM cleaned
