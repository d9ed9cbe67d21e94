-- clean_quantity: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_quantity AS raw, quantity AS clean, q_bad AS bad FROM cleaned
