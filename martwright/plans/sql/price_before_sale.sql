-- price_before_sale: the last price landed for a sale's product before the day of the sale.
WITH prices AS (
    SELECT product_name, landed_at, max(price) AS price
    FROM ({cleaned_landing})
    WHERE NOT any_bad AND price > 0 AND product_name <> 'Unknown'
    GROUP BY product_name, landed_at
),
found AS (
    SELECT m.id, max(p.landed_at) AS landed_before
    FROM mart_history m JOIN prices p ON m.product_name = p.product_name AND p.landed_at < m.sale_date
    GROUP BY m.id
)
SELECT m.id, m.sale_date, m.product_name, m.price, p.price AS price_before, f.landed_before
FROM mart_history m
LEFT JOIN found f ON m.id = f.id
LEFT JOIN prices p ON p.product_name = m.product_name AND p.landed_at = f.landed_before
