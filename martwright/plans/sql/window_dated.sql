-- window_dated: mart rows kept by the publishing window filter.
SELECT id, sale_date, product_id, product_name, category_id, category_name, customer_email_id, customer_email,
       region_id, region_name, status_id, status_name, quantity, price, discount_percent, rating
FROM mart_history WHERE sale_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
