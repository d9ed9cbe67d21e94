-- sales_summary: the mart's sales per month, category and region, with subtotals and a grand total.
SELECT CASE grouping(month, category_name, region_name) WHEN 0 THEN 'region' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, category_name, region_name, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_email) AS buyers,
       sum(price * quantity) AS gross_revenue,
       CAST((sum(CAST(price * 100 AS HUGEINT) * quantity * CAST((100 - discount_percent) * 100 AS BIGINT)) + 5000) // 10000 AS DECIMAL(31,0)) * 0.01 AS net_revenue,
       CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS average_rating
FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM mart_history)
GROUP BY GROUPING SETS ((month, category_name, region_name), (month, category_name), (month), ())
