-- pivot_by_date: calendar date by status counts.
SELECT CAST(execution_date AS DATE) AS date, CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed, CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error, CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled
FROM dq_check_log WHERE execution_date IS NOT NULL AND status IS NOT NULL GROUP BY 1
