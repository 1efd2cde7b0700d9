-- The test users' Shapley values.
-- uses: shapley_values
SELECT user_id, feature, value AS feature_value, contribution, (
    SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
    FROM tree_nodes leaf JOIN tree_nodes root USING (stage, tree_no)
    WHERE stage = 'churn' AND leaf.feature = 'leaf' AND root.node_no = 1
) AS base_value
FROM shapley_values
WHERE cohort = 'test'
