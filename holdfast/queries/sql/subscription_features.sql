-- Each subscriber's plan tier and country tier.
-- uses: first_subscription
SELECT cohort, user_id,
       CASE subscription_plan WHEN 'pro' THEN 2 WHEN 'creator' THEN 3 WHEN 'teams' THEN 3
                              WHEN 'ultimate' THEN 4 ELSE 1 END AS plan_tier,
       coalesce(tier, 0) AS user_country_tier
FROM first_subscription LEFT JOIN country_tiers USING (country_code)
