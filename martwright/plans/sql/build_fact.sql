-- build_fact: structured rows of the window or undated, looked up in the given dimensions by label.
WITH cleaned AS ({cleaned_landing}),
structured AS (
    SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
    FROM cleaned
    WHERE NOT any_bad AND (sale_date BETWEEN DATE '2026-06-30' - INTERVAL 183 DAY AND DATE '2026-06-30' OR sale_date IS NULL)
)
SELECT s.sale_date, p.id AS product_id, s.product_name, c.id AS category_id, s.category AS category_name,
       cu.id AS customer_email_id, s.customer_email, r.id AS region_id, s.region AS region_name,
       st.id AS status_id, s.status AS status_name, s.quantity, s.price, s.discount_percent, s.rating
FROM structured s
-- A label held by two members resolves to the smaller id, so every sale stays one row.
LEFT JOIN (SELECT name, min(id) AS id FROM dm_product GROUP BY name) p ON p.name = s.product_name
LEFT JOIN (SELECT name, min(id) AS id FROM dm_category GROUP BY name) c ON c.name = s.category
LEFT JOIN (SELECT email, min(id) AS id FROM dm_customer GROUP BY email) cu ON cu.email = s.customer_email
LEFT JOIN (SELECT name, min(id) AS id FROM dm_region GROUP BY name) r ON r.name = s.region
LEFT JOIN (SELECT name, min(id) AS id FROM dm_status GROUP BY name) st ON st.name = s.status
