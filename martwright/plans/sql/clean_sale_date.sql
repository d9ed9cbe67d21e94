-- clean_sale_date: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_sale_date AS raw, sale_date AS clean, date_bad AS bad FROM cleaned
