-- clean_category: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_category AS raw, category AS clean, category_bad AS bad FROM cleaned
