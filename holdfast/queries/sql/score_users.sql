-- Every user's scores, by walking each tree from its root.
-- uses: feature_values, cohort_users
WITH RECURSIVE walk AS (
    SELECT cohort, user_id, stage, tree_no, node_no
    FROM (SELECT *, 1 AS node_no FROM cohort_users) JOIN tree_nodes USING (node_no)
    UNION ALL
    SELECT cohort, user_id, stage, tree_no, 2 * node_no + if(value <= threshold, 0, 1)
    FROM walk
    JOIN tree_nodes USING (stage, tree_no, node_no)
    JOIN feature_values USING (cohort, user_id, feature)
)
SELECT cohort, user_id,
       sum(leaf_value) FILTER (stage = 'churn') AS churn_margin,
       1 / (1 + exp(-churn_margin)) AS churn_prob,
       sum(leaf_value) FILTER (stage = 'type') AS invol_margin,
       1 / (1 + exp(-invol_margin)) AS invol_prob
FROM walk JOIN tree_nodes USING (stage, tree_no, node_no)
WHERE feature = 'leaf'
GROUP BY cohort, user_id
