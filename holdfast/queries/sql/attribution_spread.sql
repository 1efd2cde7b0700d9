-- The labelled users per feature and band of contribution.
-- uses: shapley_values, churn_labels
SELECT feature, floor(20 * contribution + 0.5)::BIGINT AS band, band / 20 AS band_center,
       count(*) AS users, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM shapley_values JOIN churn_labels USING (user_id)
WHERE cohort = 'train' AND churned IS NOT NULL
GROUP BY ALL
