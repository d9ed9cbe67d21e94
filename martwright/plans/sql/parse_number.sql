-- parse_number: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_price AS raw, number_price AS clean, p_shape_bad AS bad FROM cleaned
