-- The zero-filled features of every user.
-- uses: cohort_users, payment_features, purchase_features, subscription_features
-- uses: usage_features, activation_lag, quiz_features
SELECT cohort, user_id, churn_status,
       coalesce(COLUMNS(* EXCLUDE (
           cohort, user_id, churn_status,
           completed_count, failed_count, nsfw_count, subscribed_at, first_gen_at
       )), 0)
FROM cohort_users
LEFT JOIN payment_features USING (cohort, user_id)
LEFT JOIN purchase_features USING (cohort, user_id)
LEFT JOIN subscription_features USING (cohort, user_id)
LEFT JOIN usage_features USING (cohort, user_id)
LEFT JOIN activation_lag USING (cohort, user_id)
LEFT JOIN quiz_features USING (cohort, user_id)
