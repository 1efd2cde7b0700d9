-- The train cohort's sizes, prior and purchase ceiling.
-- uses: churn_labels, purchase_features
SELECT count(*) AS train_users, count(churned) AS labelled_users,
       count(*) FILTER (churned = 1) AS churned_users,
       count(*) FILTER (is_invol = 1) AS invol_users,
       churned_users / nullif(labelled_users, 0) AS churn_prior,
       greatest(coalesce(max(total_purchases), 0), 1) AS purchase_ceiling
FROM churn_labels LEFT JOIN (FROM purchase_features WHERE cohort = 'train') USING (user_id)
