-- daily_volume_anomalies: landing volume against the previous 28 dates.
WITH daily AS (SELECT CAST(landed_at AS DATE) AS d, count(*) AS n FROM sales_landing GROUP BY 1),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM daily),
dates AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
series AS (SELECT dates.d, coalesce(daily.n, 0) AS n FROM dates LEFT JOIN daily USING (d)),
w AS (
    SELECT d, n,
           avg(n) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
           stddev_pop(n) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS spread
    FROM series
)
SELECT w.d AS landed_date, CAST(n AS BIGINT) AS rows, baseline, spread,
       CASE WHEN spread = 0 THEN n <> baseline ELSE abs(n - baseline) > 3 * spread END AS anomaly
FROM w, span WHERE w.d >= span.lo + 28
