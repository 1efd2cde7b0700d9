-- The observed and the predicted class mix.
-- uses: churn_labels, classify_churn
SELECT cohort, churn_class, count(*) AS users,
       users / sum(users) OVER (PARTITION BY cohort) AS share,
       (rank() OVER (PARTITION BY cohort ORDER BY users DESC, churn_class))::INT AS size_rank
FROM (
    SELECT 'train' AS cohort, if(churned IS NULL, 'unlabelled', churn_status) AS churn_class
    FROM churn_labels
    UNION ALL SELECT 'test', churn_type FROM classify_churn
)
GROUP BY cohort, churn_class
