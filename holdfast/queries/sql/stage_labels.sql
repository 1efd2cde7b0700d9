-- The users and labels of each model stage.
-- uses: churn_labels
SELECT 'churn' AS stage, 'train' AS cohort, user_id, churned AS label
FROM churn_labels WHERE churned IS NOT NULL
UNION ALL
SELECT 'type', 'train', user_id, is_invol FROM churn_labels WHERE churned = 1
