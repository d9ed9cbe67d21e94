-- duplicate_source_ids: cleaned ids on two or more landing rows.
WITH cleaned AS ({cleaned_landing})
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (raw_id, raw_sale_date, raw_product_name, raw_quantity, raw_price, raw_category, raw_customer_email,
                            raw_region, raw_discount_percent, raw_status, raw_rating)) AS BIGINT) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM cleaned WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
