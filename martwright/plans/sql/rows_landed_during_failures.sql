-- rows_landed_during_failures: sales landed from each check type's first failed result to its next passed one.
WITH results AS (
    SELECT check_type, execution_date AS moment, bool_or(status = 'failed') AS failed
    FROM dq_check_log
    WHERE status IN ('passed', 'failed') AND execution_date IS NOT NULL AND check_type IS NOT NULL
    GROUP BY check_type, execution_date
),
ended AS (
    SELECT r.check_type, r.moment, (SELECT min(p.moment) FROM results p WHERE p.check_type = r.check_type AND NOT p.failed AND p.moment > r.moment) AS failing_to
    FROM results r
    WHERE r.failed
),
periods AS (
    SELECT check_type, min(moment) AS failing_from, failing_to, count(*) AS failed_results
    FROM ended
    GROUP BY check_type, failing_to
)
SELECT check_type, failing_from, failing_to, failed_results,
       (SELECT count(*) FROM sales_landing s WHERE s.landed_at >= failing_from AND (failing_to IS NULL OR s.landed_at < failing_to)) AS rows_landed
FROM periods
