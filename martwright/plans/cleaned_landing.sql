-- Every landing row with its raw values, its cleaned values and what is bad about it.
WITH parsed AS (
    SELECT
        l.*,
        trim(l.id, ' ') AS id_t,
        nullif(regexp_replace(l.quantity, '[^0-9.\-\\]', '', 'g'), '') AS q_t,
        nullif(regexp_replace(l.price, '[^0-9.\-\\]', '', 'g'), '') AS p_t,
        nullif(regexp_replace(l.discount_percent, '[^0-9.\-\\]', '', 'g'), '') AS d_t,
        nullif(regexp_replace(l.rating, '[^0-9.\-\\]', '', 'g'), '') AS r_t,
        regexp_extract(l.sale_date, '(?s)^\s*([0-9]{4})[^0-9]([0-9]{1,2})[^0-9]([0-9]{1,2})([^0-9].*)?$', ['y', 'm', 'd']) AS ymd,
        regexp_full_match(l.sale_date, '(?s)\s*([0-9]{4})[^0-9]([0-9]{1,2})[^0-9]([0-9]{1,2})([^0-9].*)?') AS date_shaped,
        trim(l.product_name, ' ') AS product_t,
        trim(l.category, ' ') AS category_t,
        trim(l.region, ' ') AS region_t,
        lower(trim(l.status, ' ')) AS status_t
    FROM sales_landing l
),
typed AS (
    SELECT
        *,
        TRY_CAST(q_t AS DECIMAL(38,18)) AS q_v,
        TRY_CAST(p_t AS DECIMAL(38,18)) AS p_v,
        TRY_CAST(d_t AS DECIMAL(38,18)) AS d_v,
        TRY_CAST(r_t AS DECIMAL(38,18)) AS r_v,
        coalesce(q_t IS NOT NULL AND NOT regexp_full_match(q_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS q_bad,
        coalesce(p_t IS NOT NULL AND NOT regexp_full_match(p_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS p_shape_bad,
        coalesce(d_t IS NOT NULL AND NOT regexp_full_match(d_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS d_bad,
        coalesce(r_t IS NOT NULL AND NOT regexp_full_match(r_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS r_bad,
        CASE WHEN id_t IS NULL OR id_t = '' THEN NULL ELSE TRY_CAST(id_t AS INTEGER) END AS id_v,
        coalesce(id_t <> '' AND (NOT regexp_full_match(id_t, '[+-]?[0-9]+') OR TRY_CAST(id_t AS INTEGER) IS NULL), false) AS id_bad,
        sale_date IS NULL OR sale_date = 'invalid_date' AS date_missing,
        coalesce(trim(sale_date, ' ') = '', false) AS date_blank,
        TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(ymd.y AS INTEGER), TRY_CAST(ymd.m AS INTEGER), TRY_CAST(ymd.d AS INTEGER)) AS DATE) AS date_v,
        CASE WHEN product_t IS NULL OR product_t = '' THEN 'Unknown' ELSE product_t END AS product_c,
        CASE WHEN category_t IS NULL OR category_t = '' THEN 'Other' ELSE array_to_string(list_transform(regexp_extract_all(category_t, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS category_c,
        CASE WHEN region_t IS NULL OR region_t = '' THEN 'Unknown' ELSE array_to_string(list_transform(regexp_extract_all(region_t, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS region_c,
        CASE WHEN customer_email LIKE '%@%.%' THEN customer_email END AS email_c,
        CASE WHEN status_t IN ('completed', 'pending', 'cancelled') THEN status_t ELSE 'unknown' END AS status_c
    FROM parsed
),
flagged AS (
    SELECT
        *,
        NOT date_missing AND NOT date_blank AND (NOT coalesce(date_shaped, false) OR date_v IS NULL) AS date_bad,
        length(product_c) > 255 AS product_bad,
        length(category_c) > 100 AS category_bad,
        length(region_c) > 50 AS region_bad,
        coalesce(length(email_c) > 255, false) AS email_bad,
        p_shape_bad OR coalesce(p_v > 0 AND round(p_v, 2) > 99999999.99, false)
            OR (p_t IS NOT NULL AND NOT p_shape_bad AND p_v IS NULL AND NOT starts_with(p_t, '-')) AS p_bad
    FROM typed
),
cleaned AS (
    SELECT
        id AS raw_id, sale_date AS raw_sale_date, product_name AS raw_product_name, quantity AS raw_quantity,
        price AS raw_price, category AS raw_category, customer_email AS raw_customer_email, region AS raw_region,
        discount_percent AS raw_discount_percent, status AS raw_status, rating AS raw_rating, batch_id, landed_at,
        CASE WHEN id_bad THEN NULL ELSE id_v END AS id,
        CASE WHEN date_missing THEN NULL WHEN date_blank THEN DATE '0001-01-01' WHEN date_bad THEN NULL ELSE date_v END AS sale_date,
        CASE WHEN product_bad THEN NULL ELSE product_c END AS product_name,
        CASE WHEN q_bad THEN NULL WHEN q_v BETWEEN 0 AND 10000 THEN CAST(round(q_v, 0) AS INTEGER) ELSE 0 END AS quantity,
        CASE WHEN p_bad THEN NULL WHEN p_v > 0 THEN CAST(round(p_v, 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS price,
        CASE WHEN category_bad THEN NULL ELSE category_c END AS category,
        CASE WHEN email_bad THEN NULL ELSE email_c END AS customer_email,
        CASE WHEN region_bad THEN NULL ELSE region_c END AS region,
        CASE WHEN d_bad THEN NULL WHEN d_v BETWEEN 0 AND 100 THEN CAST(round(d_v, 2) AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS discount_percent,
        status_c AS status,
        CASE WHEN NOT r_bad AND r_v BETWEEN 0 AND 5 THEN CAST(round(r_v, 1) AS DECIMAL(3,1)) END AS rating,
        CASE WHEN q_bad THEN NULL ELSE q_v END AS number_quantity,
        CASE WHEN p_shape_bad THEN NULL ELSE p_v END AS number_price,
        id_bad, date_bad, product_bad, q_bad, p_bad, p_shape_bad, category_bad, email_bad, region_bad, d_bad, r_bad,
        id_bad OR date_bad OR product_bad OR q_bad OR p_bad OR category_bad OR email_bad OR region_bad OR d_bad OR r_bad AS any_bad
    FROM flagged
)
SELECT * FROM cleaned
