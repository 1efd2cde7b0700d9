-- Outcomes and voluntary churn per generation model.
-- uses: clean_usage, churn_labels
SELECT generation_type, count(*) AS requests,
       count(*) FILTER (status = 'completed') / requests AS completed_share,
       count(*) FILTER (status = 'failed') / requests AS failed_share,
       count(*) FILTER (status = 'nsfw') / requests AS nsfw_share,
       sum(credit_cost) AS total_credits,
       count(DISTINCT l.user_id) AS labelled_users,
       count(DISTINCT l.user_id) FILTER (churn_status = 'vol_churn')
           / nullif(labelled_users, 0) AS vol_churn_rate
FROM clean_usage u
LEFT JOIN (SELECT 'train' AS cohort, * FROM churn_labels WHERE churned IS NOT NULL) l
    ON l.cohort = u.cohort AND l.user_id = u.user_id
WHERE generation_type IS NOT NULL
GROUP BY generation_type
