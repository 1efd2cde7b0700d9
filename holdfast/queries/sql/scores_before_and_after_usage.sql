-- Each test user's churn score with all usage features at 0, and their actual scores.
-- uses: score_users, test_features, feature_values, leaf_paths
WITH idle_values AS (
    SELECT user_id, feature, if(feature IN (
        'gen_count', 'completion_rate', 'nsfw_rate', 'fail_rate_gen', 'avg_credit_cost',
        'total_credits', 'unique_models', 'gen_trend', 'frustration_score', 'avg_resolution',
        'max_resolution', 'avg_duration', 'max_duration', 'days_to_first_gen'
    ), 0, value) AS value
    FROM feature_values WHERE cohort = 'test'
), reached AS (
    SELECT user_id, leaf_key FROM leaf_paths JOIN idle_values USING (feature)
    WHERE stage = 'churn'
    GROUP BY ALL HAVING bool_and((value <= threshold) = goes_left)
), idle_scores AS (
    SELECT user_id, 1 / (1 + exp(-sum(leaf_value))) AS initial_prob
    FROM reached JOIN tree_nodes ON node_key = leaf_key GROUP BY user_id
)
SELECT user_id, initial_prob, gen_count, churn_prob, invol_prob
FROM test_features JOIN score_users USING (cohort, user_id) JOIN idle_scores USING (user_id)
