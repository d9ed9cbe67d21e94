-- dim_category: distinct members among structured rows dated in the 2026-06-30 window.
WITH cleaned AS ({cleaned_landing}),
structured AS (
    SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
    FROM cleaned
    WHERE NOT any_bad AND (sale_date BETWEEN DATE '2026-06-30' - INTERVAL 183 DAY AND DATE '2026-06-30' OR sale_date IS NULL)
)
SELECT DISTINCT category AS name FROM structured
WHERE sale_date BETWEEN DATE '2025-12-29' AND DATE '2026-06-30' AND category IS NOT NULL AND category <> 'Other'
