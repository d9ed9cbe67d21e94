-- clean_id: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_id AS raw, id AS clean, id_bad AS bad FROM cleaned
