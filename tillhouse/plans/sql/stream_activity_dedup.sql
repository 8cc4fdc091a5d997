-- The activities whose id was not delivered in the 168 hours before.
WITH counting AS (
    FROM raw_user_activity WHERE activity_id IS NOT NULL AND activity_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY activity_id, _load_timestamp ORDER BY customer_id DESC, activity_type DESC, activity_time DESC))
SELECT * FROM counting c
WHERE NOT EXISTS (FROM counting earlier WHERE earlier.activity_id = c.activity_id
    AND earlier._load_timestamp < c._load_timestamp AND earlier._load_timestamp > c._load_timestamp - INTERVAL 168 HOUR)
