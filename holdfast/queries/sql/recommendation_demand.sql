-- Voluntary churners sent to each model, and its present users.
-- uses: recommend_models, classify_churn, user_profiles
WITH sent AS (
    FROM recommend_models JOIN classify_churn USING (user_id) WHERE churn_type = 'vol_churn'
)
SELECT *, (first_picks + second_picks) / nullif(current_users, 0) AS audience_growth
FROM (
    SELECT model_id,
        (SELECT count(*) FROM sent WHERE model_1 = model_id) AS first_picks,
        (SELECT count(*) FROM sent WHERE model_2 = model_id) AS second_picks,
        (SELECT count(*) FROM user_profiles WHERE list_contains(used_models, model_id))
            AS current_users
    FROM (SELECT DISTINCT unnest(models) AS model_id FROM model_picks)
)
