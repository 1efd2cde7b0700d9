-- The labelled users with their scores.
-- uses: score_users, churn_labels
FROM score_users JOIN churn_labels USING (user_id) WHERE cohort = 'train' AND churned IS NOT NULL
