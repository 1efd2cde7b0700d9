-- The users of both cohorts.
-- uses: churn_labels, scoring_population
SELECT 'train' AS cohort, user_id, churn_status FROM churn_labels
UNION ALL
SELECT 'test', user_id, NULL FROM scoring_population WHERE scored
