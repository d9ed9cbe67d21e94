-- land_raw_sales: the eleven text columns of every landing row, unchanged.
SELECT id, sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating
FROM sales_landing
