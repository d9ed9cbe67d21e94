-- counts_by_type: rows per check type and status.
SELECT check_type, status, CAST(count(*) AS BIGINT) AS count FROM dq_check_log
WHERE check_type IS NOT NULL AND status IS NOT NULL GROUP BY check_type, status
