-- check_completeness: one check row for the 2026-03-31 window.
WITH m AS (
    SELECT
        count(*) AS v,
        CAST(coalesce(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS nulls,
        coalesce(sum(CASE WHEN product_id IS NOT NULL THEN price * quantity END), 0) AS d,
        coalesce(sum(price * quantity), 0) AS t,
        CAST(coalesce(sum(CASE WHEN quantity < 0 OR price < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS neg,
        CAST(count(*) - count(DISTINCT id) AS BIGINT) AS dup,
        CAST(coalesce(sum(CASE WHEN status_name IS NOT NULL AND lower(trim(status_name, ' ')) NOT IN ('new', 'processed', 'shipped', 'cancelled') THEN 1 ELSE 0 END), 0) AS BIGINT) AS inv
    FROM mart_history WHERE sale_date BETWEEN DATE '2025-09-29' AND DATE '2026-03-31'
)
SELECT 'completeness' AS check_type, 'v_dm_task' AS table_name,
  CASE WHEN nulls * 100 <= v THEN 'passed' ELSE 'failed' END AS status,
  CASE WHEN nulls * 100 <= v THEN 'Null product_id percentage: ' || printf('%.2f', round(CASE WHEN v = 0 THEN 0 ELSE CAST(nulls AS DECIMAL(38,10)) * 100 / v END, 2)) || '%'
       ELSE 'Null product_id percentage: ' || printf('%.2f', round(CASE WHEN v = 0 THEN 0 ELSE CAST(nulls AS DECIMAL(38,10)) * 100 / v END, 2)) || '% (threshold: 1%)' END AS error_message FROM m
