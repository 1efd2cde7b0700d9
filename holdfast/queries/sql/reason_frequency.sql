-- Reasons per predicted type.
-- uses: top_reasons, classify_churn
SELECT churn_type, feature, count(*) AS users,
       count(*) FILTER (reason_rank = 1) AS first_reason_users,
       count(*) / any_value(members) AS share, avg(contribution) AS avg_contribution
FROM (SELECT *, count(*) OVER (PARTITION BY churn_type) AS members FROM classify_churn)
JOIN top_reasons USING (user_id)
GROUP BY churn_type, feature
