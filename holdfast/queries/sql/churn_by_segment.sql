-- Observed churn per segment.
-- uses: feature_values, churn_labels
SELECT dimension, level, count(*) AS users,
       count(*) FILTER (churn_status = 'vol_churn') AS vol_users,
       count(*) FILTER (churn_status = 'invol_churn') AS invol_users,
       avg(churned) AS churn_rate,
       avg(churned) / nullif((SELECT avg(churned) FROM churn_labels), 0) AS lift
FROM (
    SELECT user_id, feature AS dimension, value::INT AS level FROM feature_values
    WHERE cohort = 'train' AND feature IN (
        'plan_tier', 'user_country_tier', 'high_risk_country', 'team_size_num', 'days_to_first_gen'
    )
    UNION ALL SELECT user_id, 'all', 0 FROM churn_labels
)
JOIN churn_labels USING (user_id)
WHERE churned IS NOT NULL
GROUP BY dimension, level
