-- mart_view: the fact's 16 columns in fixed order.
SELECT id, sale_date, product_id, product_name, category_id, category_name, customer_email_id, customer_email,
       region_id, region_name, status_id, status_name, quantity, price, discount_percent, rating
FROM mart_history
