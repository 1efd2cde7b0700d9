-- Every user's Shapley value of each feature for the churn trees, straight from the definition.
-- The expected score is a sum over leaves, and a leaf's term depends only on the features of its
-- path (its players) and on which of them the user meets (a pattern). For each leaf, pattern and
-- player, all coalitions of the leaf's players are enumerated; both are written as bit sets.
-- uses: leaf_paths, feature_values
WITH players AS (
    SELECT leaf_key, feature, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf_key ORDER BY feature) - 1) AS mask,
           (count(*) OVER (PARTITION BY leaf_key))::INT AS n
    FROM leaf_paths WHERE stage = 'churn' GROUP BY leaf_key, feature
), worth AS (
    SELECT leaf_key, pattern, coalition, bit_count(coalition)::INT AS size,
           product(if(coalition & mask > 0, (pattern & mask > 0)::INT, share)) AS weight
    FROM (
        SELECT *, unnest(range(1 << n)) AS coalition
        FROM (SELECT *, unnest(range(1 << n)) AS pattern FROM players)
    )
    GROUP BY leaf_key, pattern, coalition
), earned AS (
    SELECT leaf_key, pattern, feature,
           sum(weight * if(coalition & mask > 0,
                           factorial(greatest(size - 1, 0)) * factorial(n - size),
                           -factorial(size) * factorial(greatest(n - size - 1, 0)))
               / factorial(n)) AS part
    FROM worth JOIN players USING (leaf_key) GROUP BY ALL
), patterns AS (
    SELECT cohort, user_id, leaf_key,
           bit_or(mask) - bit_or(if((value <= threshold) = goes_left, 0, mask)) AS pattern
    FROM leaf_paths JOIN players USING (leaf_key, feature) JOIN feature_values USING (feature)
    GROUP BY ALL
), totals AS (
    SELECT cohort, user_id, earned.feature, sum(part * leaf_value) AS total
    FROM patterns JOIN earned USING (leaf_key, pattern) JOIN tree_nodes ON node_key = leaf_key
    GROUP BY ALL
)
SELECT cohort, user_id, feature, feature_index, value, coalesce(total, 0) AS contribution
FROM feature_values LEFT JOIN totals USING (cohort, user_id, feature)
