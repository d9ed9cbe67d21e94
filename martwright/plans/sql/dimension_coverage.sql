-- dimension_coverage: rows of the 2026-03-31 window lacking each dimension key.
WITH w AS (SELECT * FROM mart_history WHERE sale_date BETWEEN DATE '2025-09-29' AND DATE '2026-03-31'),
k AS (
    SELECT 'product' AS dimension, product_id AS key FROM w UNION ALL
    SELECT 'category', category_id FROM w UNION ALL
    SELECT 'customer', customer_email_id FROM w UNION ALL
    SELECT 'region', region_id FROM w UNION ALL
    SELECT 'status', status_id FROM w
),
dims AS (SELECT * FROM (VALUES ('product'), ('category'), ('customer'), ('region'), ('status')) t(dimension))
SELECT d.dimension, CAST(count(k.dimension) AS BIGINT) AS rows,
       CAST(count(k.dimension) - count(k.key) AS BIGINT) AS null_key_rows,
       CASE WHEN count(k.dimension) = 0 THEN 0.0 ELSE (count(k.dimension) - count(k.key)) * 100.0 / count(k.dimension) END AS null_key_pct
FROM dims d LEFT JOIN k ON k.dimension = d.dimension GROUP BY d.dimension
