-- The ten-minute windows, starting every five minutes, in which a customer has ten or more activities.
WITH windowed AS (
    SELECT customer_id, activity_id,
        time_bucket(INTERVAL 5 MINUTE, activity_time) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM raw_user_activity
    WHERE customer_id IS NOT NULL
        AND activity_time BETWEEN _load_timestamp - INTERVAL 24 HOUR AND _load_timestamp + INTERVAL 24 HOUR)
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT activity_id) AS activity_count
FROM windowed
GROUP BY customer_id, window_start
HAVING activity_count >= 10
