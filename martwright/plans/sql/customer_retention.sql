-- customer_retention: customers of each first-purchase month who buy again in each later month.
WITH bought AS (
    SELECT DISTINCT customer_email, CAST(date_trunc('month', sale_date) AS DATE) AS month
    FROM mart_history WHERE sale_date IS NOT NULL AND customer_email IS NOT NULL
),
cohort AS (SELECT customer_email, min(month) AS cohort_month FROM bought GROUP BY customer_email),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohort GROUP BY cohort_month),
spine AS (
    SELECT cohort_month, customers, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, s.month) AS INTEGER) AS months_later, s.customers,
       count(b.customer_email) AS active, count(b.customer_email) / s.customers AS share
FROM spine s
LEFT JOIN (SELECT * FROM bought JOIN cohort USING (customer_email)) b ON b.cohort_month = s.cohort_month AND b.month = s.month
GROUP BY s.cohort_month, s.month, s.customers
