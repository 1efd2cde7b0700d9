-- Each feature's class means and ROC-AUC, the latter from the positives' mean rank.
-- uses: rounded_values, stage_labels
SELECT stage, feature,
       avg(value) FILTER (label = 1) AS positive_mean,
       avg(value) FILTER (label = 0) AS negative_mean,
       (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
           AS roc_auc
FROM (SELECT unnest(['churn', 'type']) AS stage, feature FROM feature_catalog)
LEFT JOIN (
    SELECT *, rank() OVER (PARTITION BY stage, feature ORDER BY value)
              + (count(*) OVER (PARTITION BY stage, feature, value) - 1) / 2 AS mid_rank
    FROM rounded_values JOIN stage_labels USING (cohort, user_id)
) USING (stage, feature)
GROUP BY stage, feature
