-- fact_key_integrity: dangling, mismatched and missed dimension keys of the fact.
WITH f AS (
    SELECT 'product' AS dimension, product_id AS key, product_name AS label FROM mart_history UNION ALL
    SELECT 'category', category_id, category_name FROM mart_history UNION ALL
    SELECT 'customer', customer_email_id, customer_email FROM mart_history UNION ALL
    SELECT 'region', region_id, region_name FROM mart_history UNION ALL
    SELECT 'status', status_id, status_name FROM mart_history
),
d AS (
    SELECT 'product' AS dimension, id, name FROM dm_product UNION ALL
    SELECT 'category', id, name FROM dm_category UNION ALL
    SELECT 'customer', id, email FROM dm_customer UNION ALL
    SELECT 'region', id, name FROM dm_region UNION ALL
    SELECT 'status', id, name FROM dm_status
),
by_id AS (SELECT dimension, id, min(name) AS name FROM d GROUP BY dimension, id),
names AS (SELECT DISTINCT dimension, name FROM d WHERE name IS NOT NULL)
SELECT f.dimension,
       CAST(count(*) FILTER (WHERE f.key IS NOT NULL) AS BIGINT) AS keyed_rows,
       CAST(count(*) FILTER (WHERE f.key IS NOT NULL AND b.id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE f.key IS NOT NULL AND b.id IS NOT NULL AND f.label IS DISTINCT FROM b.name) AS BIGINT) AS mismatch_rows,
       CAST(count(*) FILTER (WHERE f.key IS NULL AND n.name IS NOT NULL) AS BIGINT) AS unkeyed_match_rows
FROM f
LEFT JOIN by_id b ON b.dimension = f.dimension AND b.id = f.key
LEFT JOIN names n ON f.key IS NULL AND n.dimension = f.dimension AND n.name = f.label
GROUP BY f.dimension
