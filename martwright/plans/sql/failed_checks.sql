-- failed_checks: rows whose status is exactly failed.
SELECT execution_date, check_type, table_name, error_message FROM dq_check_log WHERE status = 'failed'
