-- Each user's usage features and the time of their first request.
-- uses: usage_features, clean_usage
FROM usage_features
JOIN (SELECT cohort, user_id, min(created_at) AS first_gen_at FROM clean_usage GROUP BY ALL)
USING (cohort, user_id)
