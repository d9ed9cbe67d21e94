-- top_products: each category's ten best-selling products by revenue, per month.
WITH products AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category_name, product_name,
           sum(price * quantity) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM mart_history
    WHERE sale_date IS NOT NULL AND product_name <> 'Unknown'
    GROUP BY ALL
)
SELECT month, category_name, product_name, rank() OVER (PARTITION BY month, category_name ORDER BY revenue DESC) AS place, revenue, units
FROM products
QUALIFY place <= 10
