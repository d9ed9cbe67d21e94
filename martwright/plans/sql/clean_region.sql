-- clean_region: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_region AS raw, region AS clean, region_bad AS bad FROM cleaned
