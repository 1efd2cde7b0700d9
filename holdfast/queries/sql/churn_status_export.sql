-- The rows of the status file.
-- uses: classify_churn
SELECT user_id, churn_type AS churn_status FROM classify_churn
