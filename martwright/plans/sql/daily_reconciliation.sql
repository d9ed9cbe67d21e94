-- daily_reconciliation: structured and mart rows per sale date of the 2026-06-30 window, undated rows as one date.
WITH cleaned AS ({cleaned_landing}),
structured AS (
    SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
    FROM cleaned
    WHERE NOT any_bad AND (sale_date BETWEEN DATE '2026-06-30' - INTERVAL 183 DAY AND DATE '2026-06-30' OR sale_date IS NULL)
),
tagged AS (
    SELECT sale_date, 1 AS s, 0 AS m FROM structured
    UNION ALL
    SELECT sale_date, 0, 1 FROM mart_history
    WHERE sale_date BETWEEN DATE '2025-12-29' AND DATE '2026-06-30' OR sale_date IS NULL
)
SELECT sale_date, CAST(sum(s) AS BIGINT) AS structured_rows, CAST(sum(m) AS BIGINT) AS mart_rows,
       CAST(sum(s) - sum(m) AS BIGINT) AS difference
FROM tagged GROUP BY sale_date
