-- event_sessions: each user's events, split where 30 minutes or more pass without one.
WITH rows AS (
    SELECT DISTINCT user_id, ts, event_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
times AS (
    SELECT DISTINCT user_id, ts FROM rows
),
starts AS (
    SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS new
    FROM times
),
numbered AS (
    SELECT user_id, ts, sum(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM starts
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered JOIN rows USING (user_id, ts)
GROUP BY user_id, session
