-- recent_checks: the newest 500 log rows.
SELECT check_id, check_type, table_name, execution_date, status, error_message FROM dq_check_log
ORDER BY execution_date DESC NULLS FIRST, check_id DESC LIMIT 500
