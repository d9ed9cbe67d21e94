-- latest_checks: the ten newest log rows.
SELECT execution_date, check_type, table_name, status, error_message FROM dq_check_log
ORDER BY execution_date DESC NULLS FIRST, check_id DESC LIMIT 10
