-- The streamed dimension without surrogate keys: the same versions as a backfill gives.
-- uses: dim_customers_history
SELECT * EXCLUDE (version_no) FROM dim_customers_history
