-- clean_status: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_status AS raw, status AS clean, false AS bad FROM cleaned
