-- raw_anomaly_profile: anomalies per raw column.
WITH cleaned AS ({cleaned_landing}),
long AS (
    SELECT 'id' AS column_name, raw_id AS raw, CAST(id AS VARCHAR) AS clean, id_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'sale_date' AS column_name, raw_sale_date AS raw, CAST(sale_date AS VARCHAR) AS clean, date_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'product_name' AS column_name, raw_product_name AS raw, CAST(product_name AS VARCHAR) AS clean, product_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'quantity' AS column_name, raw_quantity AS raw, CAST(quantity AS VARCHAR) AS clean, q_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'price' AS column_name, raw_price AS raw, CAST(price AS VARCHAR) AS clean, p_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'category' AS column_name, raw_category AS raw, CAST(category AS VARCHAR) AS clean, category_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'customer_email' AS column_name, raw_customer_email AS raw, CAST(customer_email AS VARCHAR) AS clean, email_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'region' AS column_name, raw_region AS raw, CAST(region AS VARCHAR) AS clean, region_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'discount_percent' AS column_name, raw_discount_percent AS raw, CAST(discount_percent AS VARCHAR) AS clean, d_bad AS bad FROM cleaned
    UNION ALL
    SELECT 'status' AS column_name, raw_status AS raw, CAST(status AS VARCHAR) AS clean, false AS bad FROM cleaned
    UNION ALL
    SELECT 'rating' AS column_name, raw_rating AS raw, CAST(rating AS VARCHAR) AS clean, r_bad AS bad FROM cleaned
)
SELECT column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw, ' ') = '') AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw, ' ') <> '' AND (starts_with(raw, ' ') OR ends_with(raw, ' '))) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad,
       CAST(count(DISTINCT raw) AS BIGINT) AS distinct_raw,
       CAST(count(DISTINCT CASE WHEN NOT bad THEN clean END) AS BIGINT) AS distinct_clean
FROM long GROUP BY column_name
