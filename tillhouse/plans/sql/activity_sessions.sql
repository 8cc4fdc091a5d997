-- Visits, found by looking at the pause before every activity.
-- uses: validate_user_activity
WITH pauses AS (
    SELECT *, coalesce(activity_time > INTERVAL 30 MINUTE
        + lag(activity_time) OVER (PARTITION BY customer_id ORDER BY activity_time), true) AS opens
    FROM validate_user_activity WHERE customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY activity_time) AS session_no FROM pauses)
SELECT customer_id, session_no, min(activity_time) AS started_at, max(activity_time) AS ended_at,
    count(*) AS activity_count, count(*) FILTER (lower(trim(activity_type, ' ')) = 'checkout') AS checkouts
FROM numbered
GROUP BY ALL
