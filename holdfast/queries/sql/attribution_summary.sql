-- The labelled users' Shapley values per feature.
-- uses: shapley_values, churn_labels
SELECT feature,
       (rank() OVER (ORDER BY avg(abs(contribution)) DESC, feature_index))::INT AS importance_rank,
       avg(abs(contribution)) AS mean_abs,
       min(contribution) AS min_contribution, max(contribution) AS max_contribution,
       covar_pop(value, contribution) AS covariance
FROM shapley_values JOIN churn_labels USING (user_id)
WHERE cohort = 'train' AND churned IS NOT NULL
GROUP BY feature, feature_index
