-- The ten lowest user ids of the status file.
-- uses: churn_status_export
FROM churn_status_export ORDER BY user_id LIMIT 10
