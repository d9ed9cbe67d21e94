-- minute_timeline: rows per minute and status.
SELECT date_trunc('minute', execution_date) AS minute, status, CAST(count(*) AS BIGINT) AS count FROM dq_check_log
WHERE execution_date IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
