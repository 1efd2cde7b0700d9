-- Each test user's first two untried models.
-- uses: user_profiles
SELECT user_id, untried[1] AS model_1,
       list_filter(untried, lambda model: model != untried[1])[1] AS model_2
FROM (
    SELECT user_id, list_filter(
        coalesce(by_goal.models, []) || coalesce(by_role.models, []) || coalesce(rest.models, []),
        lambda model: NOT list_contains(used_models, model)
    ) AS untried
    FROM user_profiles
    LEFT JOIN model_picks by_goal ON by_goal.pick_key = 'goal.' || first_feature
    LEFT JOIN model_picks by_role ON by_role.pick_key = 'role.' || role
    LEFT JOIN model_picks rest ON rest.pick_key = 'fallback'
)
