-- late_arriving_rows: per landing date, rows with a real sale date that landed late or too late.
WITH cleaned AS ({cleaned_landing}),
d AS (SELECT CAST(landed_at AS DATE) AS landed_date, sale_date FROM cleaned
      WHERE sale_date IS NOT NULL AND NOT date_bad AND sale_date <> DATE '0001-01-01')
SELECT landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed_date - sale_date > 2) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE landed_date - sale_date > 183) AS BIGINT) AS missed,
       CAST(max(landed_date - sale_date) AS INTEGER) AS max_lag_days
FROM d GROUP BY landed_date
