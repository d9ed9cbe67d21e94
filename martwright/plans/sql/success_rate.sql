-- success_rate: unrounded pass rate, gap to 95 and band.
WITH r AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE status = 'passed') * 100.0 / count(*) END AS success_rate FROM dq_check_log)
SELECT success_rate, success_rate - 95 AS gap_to_target,
       CASE WHEN success_rate >= 95 THEN '95-100' WHEN success_rate >= 80 THEN '80-95' WHEN success_rate >= 50 THEN '50-80' ELSE '0-50' END AS band
FROM r
