-- Test users' country-risk flags by both cohorts' rates.
-- uses: linked_attempts, country_fail_rates
SELECT user_id,
       max(if(own.high_risk, 1, 0)) AS own_flag,
       max(if(learned.high_risk, 1, 0)) AS train_flag,
       bool_or(billing_address_country IS NOT NULL AND learned.country IS NULL) AS unseen_country,
       own_flag != train_flag AS differs
FROM linked_attempts a
LEFT JOIN country_fail_rates own
    ON own.cohort = 'test' AND own.country = billing_address_country
LEFT JOIN country_fail_rates learned
    ON learned.cohort = 'train' AND learned.country = billing_address_country
WHERE a.cohort = 'test' AND user_id IS NOT NULL
GROUP BY user_id
