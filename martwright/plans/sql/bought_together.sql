-- bought_together: products in the same buyer's basket of a day, in two baskets and 0.1 % of all at least.
WITH lines AS (
    SELECT DISTINCT customer_email, sale_date, product_name
    FROM mart_history
    WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL AND product_name <> 'Unknown'
),
held AS (
    SELECT *, customer_email || ' ' || sale_date AS basket, count(*) OVER (PARTITION BY customer_email, sale_date) AS size FROM lines
),
kept AS (
    SELECT basket, product_name FROM held WHERE size > 1
),
total AS (
    SELECT count(DISTINCT basket) AS n FROM kept
),
single AS (
    SELECT product_name, count(*) AS n FROM kept GROUP BY product_name
),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets
    FROM kept a JOIN kept b ON a.basket = b.basket AND a.product_name < b.product_name
    GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / total.n AS share, baskets * total.n / (a.n * b.n) AS lift
FROM pairs, total, single a, single b
WHERE a.product_name = product_a AND b.product_name = product_b AND baskets >= 2 AND baskets >= 0.001 * total.n
