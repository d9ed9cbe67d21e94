-- corrected_sales: sales that the second delivery added, withdrew or changed, with their revenue in both.
WITH delivered AS (
    SELECT 'before' AS side, * FROM ({cleaned_landing})
    UNION ALL
    SELECT 'after' AS side, * FROM ({cleaned_relanding})
),
structured AS (
    SELECT * FROM delivered
    WHERE NOT any_bad AND id IS NOT NULL AND (sale_date BETWEEN DATE '2026-06-30' - INTERVAL 183 DAY AND DATE '2026-06-30' OR sale_date IS NULL)
),
sides AS (
    SELECT id, side, count(*) AS n, sum(price * quantity) AS revenue,
           list_sort(list(DISTINCT {'a': sale_date, 'b': product_name, 'c': quantity, 'd': price, 'e': category, 'f': customer_email,
                                    'g': region, 'h': discount_percent, 'i': status, 'j': rating})) AS versions
    FROM structured GROUP BY id, side
),
compared AS (
    SELECT coalesce(b.id, a.id) AS id, b.n AS n_b, a.n AS n_a, b.revenue AS r_b, a.revenue AS r_a, b.versions AS v_b, a.versions AS v_a
    FROM (FROM sides WHERE side = 'before') b FULL JOIN (FROM sides WHERE side = 'after') a ON a.id = b.id
    WHERE b.versions IS DISTINCT FROM a.versions
),
columns AS (
    SELECT *, [
        {'name': 'sale_date', 'b': [CAST(x.a AS VARCHAR) FOR x IN v_b], 'a': [CAST(x.a AS VARCHAR) FOR x IN v_a]},
        {'name': 'product_name', 'b': [x.b FOR x IN v_b], 'a': [x.b FOR x IN v_a]},
        {'name': 'quantity', 'b': [CAST(x.c AS VARCHAR) FOR x IN v_b], 'a': [CAST(x.c AS VARCHAR) FOR x IN v_a]},
        {'name': 'price', 'b': [CAST(x.d AS VARCHAR) FOR x IN v_b], 'a': [CAST(x.d AS VARCHAR) FOR x IN v_a]},
        {'name': 'category', 'b': [x.e FOR x IN v_b], 'a': [x.e FOR x IN v_a]},
        {'name': 'customer_email', 'b': [x.f FOR x IN v_b], 'a': [x.f FOR x IN v_a]},
        {'name': 'region', 'b': [x.g FOR x IN v_b], 'a': [x.g FOR x IN v_a]},
        {'name': 'discount_percent', 'b': [CAST(x.h AS VARCHAR) FOR x IN v_b], 'a': [CAST(x.h AS VARCHAR) FOR x IN v_a]},
        {'name': 'status', 'b': [x.i FOR x IN v_b], 'a': [x.i FOR x IN v_a]},
        {'name': 'rating', 'b': [CAST(x.j AS VARCHAR) FOR x IN v_b], 'a': [CAST(x.j AS VARCHAR) FOR x IN v_a]}
    ] AS held
    FROM compared
)
SELECT id, CASE WHEN n_b IS NULL THEN 'added' WHEN n_a IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       CASE WHEN n_b IS NULL OR n_a IS NULL THEN [] ELSE
           [h.name FOR h IN held IF list_sort(list_distinct([coalesce('=' || x, '') FOR x IN h.b])) <> list_sort(list_distinct([coalesce('=' || x, '') FOR x IN h.a]))]
       END AS changed_columns,
       coalesce(n_b, 0) AS rows_before, coalesce(n_a, 0) AS rows_after, coalesce(r_b, 0) AS revenue_before, coalesce(r_a, 0) AS revenue_after
FROM columns
