-- check_kpis: totals and pass rate over the whole log.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(*) FILTER (WHERE status = 'passed') * 100.0 / count(*), 1) END AS success_rate
FROM dq_check_log
