"""Tests for tree ensemble scoring against a brute-force reference, and for model persistence."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from holdfast.functions import trees
from holdfast.functions.trees import LEAF, Ensemble, Node
from holdfast.sources import models
from tests.support import collect_plan_metrics, collect_as_dict, session_setting

ORDER = [
    "txn_count",
    "fail_count",
    "nsfw_rate",
    "plan_tier",
    "gen_count",
    "total_credits",
]
SCHEMA = ", ".join(f"{name} double" for name in ORDER)


def random_tree(rng, depth, node_id=1, cover=1000.0):
    """Build an unbalanced tree with features repeated along paths, never using the last feature."""
    if depth == 0 or (node_id > 1 and rng.random() < 0.2):
        return {node_id: Node(LEAF, 0.0, rng.uniform(-1, 1), cover)}
    left_cover = cover * rng.uniform(0.02, 0.98)
    return {
        node_id: Node(rng.choice(ORDER[:-1]), float(rng.randrange(4)), 0.0, cover),
        **random_tree(rng, depth - 1, 2 * node_id, left_cover),
        **random_tree(rng, depth - 1, 2 * node_id + 1, cover - left_cover),
    }


def expected_score(ensemble, known_features):
    def score_subtree(tree, node_id):
        node = tree[node_id]
        if node.feature == LEAF:
            return node.leaf_value
        if node.feature in known_features:
            return score_subtree(
                tree, 2 * node_id + (known_features[node.feature] > node.threshold)
            )
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(score_subtree(tree, child) * tree[child].cover for child in children)
            / node.cover
        )

    return sum(score_subtree(tree, 1) for tree in ensemble.trees)


def shapley_value(ensemble, feature_values, feature):
    other_features = [
        (name, value) for name, value in feature_values.items() if name != feature
    ]
    return sum(
        (
            expected_score(
                ensemble, {**dict(coalition), feature: feature_values[feature]}
            )
            - expected_score(ensemble, dict(coalition))
        )
        / (len(feature_values) * comb(len(other_features), size))
        for size in range(len(feature_values))
        for coalition in combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def ensemble():
    rng = random.Random(5)
    return Ensemble([random_tree(rng, depth) for depth in (0, 1, 2, 3, 5, 5, 8)])


def test_empty_ensemble_scores_zero(spark):
    empty_ensemble = Ensemble([])
    columns = trees.predict_margin(empty_ensemble, []), trees.contributions(
        empty_ensemble, ["id"]
    )
    assert tuple(spark.range(1).select(*columns).first()) == (0.0, [0.0])


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, ensemble):
    calibration = models.Calibration(1 / 3, 12, 0.5123)
    model = models.ChurnModel(
        {"churn": ensemble, "type": Ensemble([])}, ORDER, calibration
    )
    models.save_model(spark, model, str(tmp_path))
    assert models.load_model(spark, str(tmp_path)) == model
    with pytest.raises(Exception, match="already exists"):
        models.save_model(spark, model, str(tmp_path))


@pytest.mark.parametrize(
    "root, children, complaint",
    [
        ("gen_count", [2], "missing or stray nodes: .3."),
        ("shoe_size", [2, 3], "shoe_size"),
    ],
)
def test_read_trees_rejects_invalid_trees(spark, tmp_path, root, children, complaint):
    tree = {
        1: Node(root, 1.0, 0.0, 2.0),
        **dict.fromkeys(children, Node(LEAF, 0.0, 0.1, 1.0)),
    }
    models.write_trees(spark, {"churn": Ensemble([tree])}, str(tmp_path))
    with pytest.raises(ValueError, match=complaint):
        models.read_trees(spark, str(tmp_path))


def make_weighted_users(spark, num_users, num_partitions):
    feature_exprs = (f"pmod(hash(id, '{name}'), 5) AS {name}" for name in ORDER)
    users = spark.range(0, num_users, 1, num_partitions)
    return users.selectExpr(
        "id % 2 AS label", "1 + id % 7 / 3 AS weight", *feature_exprs
    )


@pytest.mark.parametrize(
    "count, tasks", [(200, 3), (2, 5)], ids=["many batches", "empty tasks"]
)
def test_staged_losses_match_truncated_ensemble_losses(spark, ensemble, count, tasks):
    deep_tree = random_tree(random.Random(2), 12)
    assert len(deep_tree) > 256
    zero_tree, large_margin_tree = (
        {1: Node(LEAF, 0.0, value, 1.0)} for value in (0.0, 1000.0)
    )
    stages = [*ensemble.trees, deep_tree, zero_tree, large_margin_tree]
    users = make_weighted_users(spark, count, tasks)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        losses = collect_as_dict(
            trees.staged_losses(users, Ensemble(stages)), "trees", "loss"
        )

    rows = [row.asDict() for row in users.collect()]
    expected_losses = {}
    for num_trees in range(1, len(stages) + 1):
        truncated = Ensemble(stages[:num_trees])
        error_margins = [
            (1 - 2 * row["label"]) * expected_score(truncated, row) for row in rows
        ]
        expected_losses[num_trees] = np.average(
            np.logaddexp(0, error_margins), weights=[row["weight"] for row in rows]
        )
    assert losses == pytest.approx(expected_losses, rel=1e-12)
    assert losses[len(stages) - 1] == losses[len(stages) - 2]


def test_staged_losses_shuffle_one_row_per_task_and_tree(spark, ensemble):
    plan_metrics = collect_plan_metrics(
        trees.staged_losses(make_weighted_users(spark, 50_000, 2), ensemble)
    )
    shuffled_records = sum(
        metrics.get("shuffleRecordsWritten", 0) for _, metrics in plan_metrics
    )
    assert shuffled_records == 2 * len(ensemble.trees)
