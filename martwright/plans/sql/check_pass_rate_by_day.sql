-- check_pass_rate_by_day: checks, passes and pass rate per calendar date and check type.
SELECT CAST(execution_date AS DATE) AS date, check_type, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed,
       count(*) FILTER (WHERE status = 'passed') * 100.0 / count(*) AS pass_rate_pct
FROM dq_check_log WHERE execution_date IS NOT NULL AND check_type IS NOT NULL GROUP BY 1, 2
