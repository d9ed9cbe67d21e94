-- check_run_summary: one row per run (shared execution_date).
SELECT execution_date, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) - count(*) FILTER (WHERE status = 'passed') - count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS other,
       min(check_id) AS first_check_id,
       coalesce(string_agg(check_type, ',' ORDER BY check_id) = 'correctness,completeness,consistency,consistency,uniqueness,validity', false) AS complete
FROM dq_check_log WHERE execution_date IS NOT NULL GROUP BY execution_date
