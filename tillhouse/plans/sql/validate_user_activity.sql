-- The last-loaded row of each activity, if it has a time.
SELECT * FROM raw_user_activity
WHERE activity_id IS NOT NULL
QUALIFY activity_time IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY activity_id ORDER BY _load_timestamp DESC, customer_id DESC, activity_type DESC, activity_time DESC)
