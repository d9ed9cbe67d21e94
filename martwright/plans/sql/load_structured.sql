-- load_structured: cleaned rows without a bad value, dated in the 2026-06-30 window or undated.
WITH cleaned AS ({cleaned_landing}),
structured AS (
    SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
    FROM cleaned
    WHERE NOT any_bad AND (sale_date BETWEEN DATE '2026-06-30' - INTERVAL 183 DAY AND DATE '2026-06-30' OR sale_date IS NULL)
)
SELECT * FROM structured
