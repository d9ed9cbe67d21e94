-- clean_email: raw text, cleaned value and bad flag per landing row.
WITH cleaned AS ({cleaned_landing})
SELECT raw_customer_email AS raw, customer_email AS clean, email_bad AS bad FROM cleaned
