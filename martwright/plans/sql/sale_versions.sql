-- sale_versions: the values of each source sale id and the time for which they held.
WITH good AS (
    SELECT *,
           (sale_date, product_name, quantity, price, category, customer_email, region, discount_percent, status, rating)::STRUCT(
               sale_date DATE, product_name VARCHAR, quantity INTEGER, price DECIMAL(10,2), category VARCHAR, customer_email VARCHAR,
               region VARCHAR, discount_percent DECIMAL(5,2), status VARCHAR, rating DECIMAL(3,1)) AS held
    FROM ({cleaned_landing})
    WHERE NOT any_bad AND id IS NOT NULL
),
ranked AS (
    SELECT id, landed_at, held, row_number() OVER (
        PARTITION BY id, landed_at
        ORDER BY sale_date DESC NULLS LAST, product_name DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
                 category DESC NULLS LAST, customer_email DESC NULLS LAST, region DESC NULLS LAST, discount_percent DESC NULLS LAST,
                 status DESC NULLS LAST, rating DESC NULLS LAST) AS place
    FROM good
),
changes AS (
    SELECT id, landed_at, held
    FROM ranked
    WHERE place = 1
    WINDOW w AS (PARTITION BY id ORDER BY landed_at)
    QUALIFY lag(landed_at) OVER w IS NULL OR held IS DISTINCT FROM lag(held) OVER w
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       held.sale_date, held.product_name, held.quantity, held.price, held.category, held.customer_email, held.region,
       held.discount_percent, held.status, held.rating
FROM changes
WINDOW w AS (PARTITION BY id ORDER BY landed_at)
