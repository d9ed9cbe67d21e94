-- clean_discount: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_discount_percent AS raw, discount_percent AS clean, d_bad AS bad FROM cleaned
