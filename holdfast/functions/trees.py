"""Tree ensemble inference: margins, staged losses and exact SHAP values.

Everything runs on Arrow batches on the executors. In SQL, a few hundred trees would expand to tens
of thousands of expressions, too many for Spark to compile efficiently.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from holdfast.functions.vectors import feature_array

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = "leaf"
ROOT = 1

# SHAP needs a lookup table of 2 ** depth entries per leaf and per feature on its path.
MAX_DEPTH = 8


class Node(NamedTuple):
    """A split or leaf node. Values <= ``threshold`` go left; ``cover`` is the node's weight."""

    feature: str
    threshold: float
    leaf_value: float
    cover: float


class _Condition(NamedTuple):
    """A path's bounds on one feature, and the fraction of cover that passes those splits."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


# Nodes keyed by id: the root is 1, and the children of node n are 2n and 2n + 1.
Tree = Mapping[int, Node]
_Path = Mapping[str, _Condition]


def _iter_leaf_paths(
    tree: Tree, node_id: int, path: _Path
) -> Iterator[tuple[float, _Path]]:
    """Yield the value and path of each leaf under a node, merging splits on the same feature."""
    node = tree[node_id]
    if node.feature == LEAF:
        yield node.leaf_value, path
        return
    lower, upper, cover_fraction = path.get(node.feature, _Condition())
    left = (lower, min(upper, node.threshold))
    right = (max(lower, node.threshold), upper)
    for child_id, bounds in ((2 * node_id, left), (2 * node_id + 1, right)):
        condition = _Condition(
            *bounds, cover_fraction * tree[child_id].cover / node.cover
        )
        yield from _iter_leaf_paths(tree, child_id, {**path, node.feature: condition})


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: Sequence[Tree]

    @property
    def features(self) -> set[str]:
        """The features used in at least one split."""
        return {node.feature for tree in self.trees for node in tree.values()} - {LEAF}

    @property
    def base_value(self) -> float:
        """The SHAP base value: the expected log-odds when no features are known."""
        return float(
            sum(
                node.leaf_value * node.cover / tree[ROOT].cover
                for tree in self.trees
                for node in tree.values()
                if node.feature == LEAF
            )
        )


def _columns(batch: pa.Array, feature_names: Sequence[str]) -> dict[str, np.ndarray]:
    matrix = batch.flatten().to_numpy().reshape(len(batch), len(feature_names))
    return dict(
        zip(feature_names, np.nan_to_num(matrix.T.copy(), copy=False), strict=True)
    )


def _predict_leaf_indices(
    tree: Tree,
    node_id: int,
    index_by_id: Mapping[int, np.integer],
    columns: Mapping[str, np.ndarray],
) -> np.ndarray:
    node = tree[node_id]
    if node.feature == LEAF:
        return np.asarray(index_by_id[node_id])
    left = _predict_leaf_indices(tree, 2 * node_id, index_by_id, columns)
    right = _predict_leaf_indices(tree, 2 * node_id + 1, index_by_id, columns)
    # A branchless select on small integers is several times faster than np.where.
    return right ^ ((left ^ right) * (columns[node.feature] <= node.threshold))


def _predict_leaf_values(tree: Tree, columns: Mapping[str, np.ndarray]) -> np.ndarray:
    indices = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
    leaf_indices = _predict_leaf_indices(
        tree, ROOT, dict(zip(tree, indices, strict=True)), columns
    )
    return np.array([node.leaf_value for node in tree.values()], dtype=float).take(
        leaf_indices
    )


def predict_margin(ensemble: Ensemble, feature_names: Sequence[str]) -> Column:
    """Predict each row's log-odds.

    ``feature_names`` must name non-null columns and include every feature the ensemble uses.
    """

    @F.arrow_udf(DoubleType())
    def tree_margin(batch: pa.Array) -> pa.Array:
        columns = _columns(batch, feature_names)
        margins = np.zeros(len(batch))
        for tree in ensemble.trees:
            margins += _predict_leaf_values(tree, columns)
        return pa.array(margins)

    return tree_margin(feature_array(feature_names))


def staged_losses(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the mean log ``loss`` for each number of ``trees``, using ``label`` and ``weight``.

    Each partition emits one partial sum per tree. Partial sums are added in sorted order, so
    floating-point results, including ties, do not depend on task completion order.
    """
    input_cols = ["label", "weight", *sorted(ensemble.features)]
    tree_count = len(ensemble.trees)

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, weights = np.zeros((2, tree_count))
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in input_cols}
            sign = 1 - 2 * columns["label"]
            log_odds = np.zeros(len(batch))
            for index, tree in enumerate(ensemble.trees):
                log_odds += _predict_leaf_values(tree, columns)
                loss = np.maximum(sign * log_odds, 0) + np.log1p(
                    np.exp(-np.abs(log_odds))
                )
                losses[index] += (loss * columns["weight"]).sum()
            weights += columns["weight"].sum()
        yield pa.record_batch(
            {"trees": np.arange(tree_count) + 1, "loss": losses, "weight": weights}
        )

    def sorted_sum(column: str) -> Column:
        return F.aggregate(
            F.sort_array(F.collect_list(column)), F.lit(0.0), lambda acc, x: acc + x
        )

    return (
        examples.selectExpr(*(f"double({name}) AS {name}" for name in input_cols))
        .mapInArrow(sum_partition_losses, "trees bigint, loss double, weight double")
        .groupBy("trees")
        .agg((sorted_sum("loss") / sorted_sum("weight")).alias("loss"))
    )


def _shapley_weights(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute each feature's Shapley weight per leaf from ``cover_fractions[leaf, feature]``.

    The result is indexed by leaf, feature and bitmask, where bit ``i`` is set if a row satisfies
    the path's condition on feature ``i``. A leaf's weight in the expected score is a product with
    one factor per feature: ``satisfied`` if the feature is known, otherwise its cover fraction
    ``c``. The Shapley value of this product is ``satisfied - c`` times the integral over ``t`` in
    [0, 1] of the other factors, each interpolated as ``c + t * (satisfied - c)`` (Owen,
    "Multilinear extensions of games", 1972). The integrand is a polynomial, so Gauss-Legendre
    quadrature is exact.
    """
    n_features = cover_fractions.shape[1]
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    satisfied = (np.arange(2**n_features) >> np.arange(n_features)[:, None]) & 1
    deltas = satisfied - cover_fractions[:, :, None]
    factors = cover_fractions[:, :, None, None] + deltas[..., None] * (points + 1) / 2
    integrand = factors.prod(axis=1, keepdims=True) / factors
    return deltas * (integrand * weights / 2).sum(axis=-1)


def _build_contribution_tables(ensemble: Ensemble) -> list[tuple[_Path, np.ndarray]]:
    """Return each leaf's path and its contribution table, indexed by feature and bitmask."""
    leaves = [
        leaf for tree in ensemble.trees for leaf in _iter_leaf_paths(tree, ROOT, {})
    ]
    tables = []
    for n_features in sorted({len(path) for _, path in leaves} - {0}):
        values, paths = zip(
            *(leaf for leaf in leaves if len(leaf[1]) == n_features), strict=True
        )
        cover_fractions = np.array(
            [[condition.share for condition in path.values()] for path in paths]
        )
        leaf_contributions = np.array(values)[:, None, None] * _shapley_weights(
            cover_fractions
        )
        tables.extend(zip(paths, leaf_contributions, strict=True))
    return tables


def _compute_shap_values(
    batch: pa.Array,
    feature_names: Sequence[str],
    tables: Sequence[tuple[_Path, np.ndarray]],
) -> pa.Array:
    columns = _columns(batch, feature_names)

    @cache
    def is_in_bounds(feature: str, lower: float, upper: float) -> np.ndarray:
        return ((columns[feature] > lower) & (columns[feature] <= upper)).view(np.uint8)

    shap_values = {feature: np.zeros(len(batch)) for feature in feature_names}
    for path, table in tables:
        bitmask = sum(
            is_in_bounds(feature, condition.above, condition.up_to) * np.uint8(2**bit)
            for bit, (feature, condition) in enumerate(path.items())
        ).astype(np.intp)
        for feature, values_by_bitmask in zip(path, table, strict=True):
            shap_values[feature] += values_by_bitmask[bitmask]
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(feature_names)
    return pa.ListArray.from_arrays(
        offsets, np.column_stack(list(shap_values.values())).ravel()
    )


def contributions(ensemble: Ensemble, feature_names: Sequence[str]) -> Column:
    """Compute each row's exact SHAP values in log-odds, as an array in ``feature_names`` order.

    Splits on unknown features use the cover-weighted average of their children (path-dependent
    TreeSHAP: Lundberg, Erion and Lee, 2018). The SHAP values plus the ensemble's ``base_value``
    sum to the output of ``predict_margin``.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def tree_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _build_contribution_tables(ensemble)
        for batch in batches:
            yield _compute_shap_values(batch, feature_names, tables)

    return tree_contributions(feature_array(feature_names))
