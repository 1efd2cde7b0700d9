-- Every user's features as an array.
-- uses: feature_values, churn_labels
SELECT cohort, user_id, list(value ORDER BY feature_index) AS features,
       if(cohort = 'train', any_value(churned), NULL) AS churned
FROM feature_values LEFT JOIN churn_labels USING (user_id)
GROUP BY cohort, user_id
