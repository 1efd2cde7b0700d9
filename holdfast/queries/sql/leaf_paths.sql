-- For every leaf, each split above it: the side taken and the share of the cover that takes it.
SELECT leaf.stage, leaf.node_key AS leaf_key, split.feature, split.threshold,
       child.node_no % 2 = 0 AS goes_left, child.cover / split.cover AS share
FROM (SELECT *, unnest(range(8))::INT AS height FROM tree_nodes WHERE feature = 'leaf') leaf
JOIN tree_nodes child ON child.stage = leaf.stage AND child.tree_no = leaf.tree_no
    AND child.node_no = leaf.node_no >> height
JOIN tree_nodes split ON split.stage = leaf.stage AND split.tree_no = leaf.tree_no
    AND split.node_no = child.node_no // 2
