-- expire_customers: the mart without emails and keys of customers with no sale in the 183 days up to 2026-03-31 or later.
WITH active AS (
    SELECT DISTINCT lower(trim(customer_email, ' ')) AS customer
    FROM mart_history
    WHERE sale_date >= DATE '2026-03-31' - INTERVAL 183 DAY AND customer_email IS NOT NULL
),
expired AS (
    SELECT id FROM dm_customer
    WHERE email IS NOT NULL AND lower(trim(email, ' ')) NOT IN (SELECT customer FROM active)
),
marked AS (
    SELECT *, customer_email IS NOT NULL AND lower(trim(customer_email, ' ')) NOT IN (SELECT customer FROM active) AS gone
    FROM mart_history
)
SELECT id, sale_date, product_id, product_name, category_id, category_name,
       CASE WHEN NOT gone AND (customer_email_id IN (SELECT id FROM expired)) IS NOT TRUE THEN customer_email_id END AS customer_email_id,
       CASE WHEN NOT gone THEN customer_email END AS customer_email,
       region_id, region_name, status_id, status_name, quantity, price, discount_percent, rating
FROM marked
