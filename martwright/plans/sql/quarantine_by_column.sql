-- quarantine_by_column: quarantined landing rows per landing date and unparsable column.
WITH cleaned AS ({cleaned_landing}),
flags AS (
    SELECT CAST(landed_at AS DATE) AS landed_date,
           unnest(['id', 'sale_date', 'product_name', 'quantity', 'price', 'category', 'customer_email', 'region', 'discount_percent', 'rating']) AS column_name,
           unnest([id_bad, date_bad, product_bad, q_bad, p_bad, category_bad, email_bad, region_bad, d_bad, r_bad]) AS bad
    FROM cleaned WHERE any_bad
)
SELECT landed_date, column_name, CAST(count(*) AS BIGINT) AS bad_rows FROM flags WHERE bad GROUP BY landed_date, column_name
