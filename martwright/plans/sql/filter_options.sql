-- filter_options: distinct statuses and check types of the newest 500 rows.
WITH recent AS (SELECT check_id, check_type, table_name, execution_date, status, error_message FROM dq_check_log ORDER BY execution_date DESC NULLS FIRST, check_id DESC LIMIT 500)
SELECT DISTINCT 'status' AS field, status AS value FROM recent
UNION
SELECT DISTINCT 'check_type', check_type FROM recent
