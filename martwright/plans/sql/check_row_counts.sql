-- check_row_counts: structured (2026-03-31 load) versus mart rows dated in its window.
WITH cleaned AS ({cleaned_landing}),
structured AS (
    SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
    FROM cleaned
    WHERE NOT any_bad AND (sale_date BETWEEN DATE '2026-03-31' - INTERVAL 183 DAY AND DATE '2026-03-31' OR sale_date IS NULL)
),
m AS (
    SELECT
        count(*) AS v,
        CAST(coalesce(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS nulls,
        coalesce(sum(CASE WHEN product_id IS NOT NULL THEN price * quantity END), 0) AS d,
        coalesce(sum(price * quantity), 0) AS t,
        CAST(coalesce(sum(CASE WHEN quantity < 0 OR price < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS neg,
        CAST(count(*) - count(DISTINCT id) AS BIGINT) AS dup,
        CAST(coalesce(sum(CASE WHEN status_name IS NOT NULL AND lower(trim(status_name, ' ')) NOT IN ('new', 'processed', 'shipped', 'cancelled') THEN 1 ELSE 0 END), 0) AS BIGINT) AS inv
    FROM mart_history WHERE sale_date BETWEEN DATE '2025-09-29' AND DATE '2026-03-31'
),
s AS (SELECT count(*) AS n FROM structured WHERE sale_date BETWEEN DATE '2025-09-29' AND DATE '2026-03-31')
SELECT 'correctness' AS check_type, 'v_dm_task' AS table_name,
  CASE WHEN s.n = m.v THEN 'passed' ELSE 'failed' END AS status,
  CASE WHEN s.n = m.v THEN 'Counts match: source=' || s.n || ', view=' || m.v
       ELSE 'Count mismatch: source=' || s.n || ', view=' || m.v END AS error_message
FROM m, s
