-- status_distribution: rows and share per non-NULL status.
SELECT status, CAST(count(*) AS BIGINT) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM dq_check_log WHERE status IS NOT NULL GROUP BY status ORDER BY count DESC
