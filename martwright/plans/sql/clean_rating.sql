-- clean_rating: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_rating AS raw, rating AS clean, r_bad AS bad FROM cleaned
