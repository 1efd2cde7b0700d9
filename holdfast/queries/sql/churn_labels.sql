-- Each train user's first status and its labels.
SELECT user_id, churn_status,
       CASE churn_status WHEN 'not_churned' THEN 0 WHEN 'vol_churn' THEN 1 WHEN 'invol_churn' THEN 1
       END AS churned,
       CASE churn_status WHEN 'not_churned' THEN 0 WHEN 'vol_churn' THEN 0 WHEN 'invol_churn' THEN 1
       END AS is_invol
FROM user_roster
WHERE cohort = 'train' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_seq) = 1
