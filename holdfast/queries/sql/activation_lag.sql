-- Whole days from subscribing to the first request.
-- uses: clean_usage, first_subscription
SELECT cohort, user_id, subscribed_at, min(created_at) AS first_gen_at,
       CASE WHEN subscribed_at IS NULL OR first_gen_at IS NULL THEN 14
            WHEN first_gen_at < subscribed_at THEN 0
            ELSE least((epoch_us(first_gen_at) - epoch_us(subscribed_at)) // 86400000000, 14)
       END::INT AS days_to_first_gen
FROM first_subscription JOIN clean_usage USING (cohort, user_id)
GROUP BY cohort, user_id, subscribed_at
