"""Reproducible training of class-weighted gradient-boosted trees with MLlib."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.trees import LEAF, ROOT, Ensemble, Node, Tree, staged_losses
from holdfast.functions.vectors import feature_array
from holdfast.operators.sampling import SEED
from holdfast.sources.scratch import checkpoint_dataframe, new_scratch_folder
from holdfast.sources.small import collect_small

# min_child_weight bounds the Hessian sum of the logistic loss, to which each row adds at most
# 0.25. MLlib bounds the row count instead.
_ROWS_PER_CHILD_WEIGHT = 4

# MLlib's raw score, and so its loss, is defined on half the log-odds.
_LOG_ODDS_PER_SCORE = 2.0

# Floating-point sums differ in their last bits between runs. Features are quantised to this grid
# for training so that rounding noise cannot change a split.
_FIT_GRID = 2.0**20

_MAX_ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one training run.

    Attributes:
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
        min_child_weight: Minimum Hessian sum in a child node; about a quarter of its row count.
        min_split_gain: Minimum reduction in residual variance required to split a node.
    """

    trees: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    min_child_weight: int
    min_split_gain: float = 0.0


def _to_feature_vector(values: Column, feature_names: Sequence[str]) -> Column:
    metadata = {"ml_attr": {"num_attrs": len(feature_names)}}
    return array_to_vector(values).alias("features", metadata=metadata)


def training_partition_count(row_count: int) -> int:
    """Return the partition count. Boosting runs many short jobs, so keep it low for small data."""
    return math.ceil(
        max(math.sqrt(row_count) / 150, row_count / _MAX_ROWS_PER_PARTITION, 1)
    )


def prepare_training_examples(
    examples: DataFrame, feature_names: Sequence[str], row_count: int
) -> DataFrame:
    """Partition deterministically and replace the id and feature columns with a feature vector.

    MLlib samples rows per partition, so training is reproducible only if every partition holds the
    same rows in the same order. The result is checkpointed, so it survives executor loss and can
    be reused across fits.
    """
    quantised = F.transform(
        feature_array(feature_names), lambda x: F.rint(x * _FIT_GRID) / _FIT_GRID
    )
    passthrough_cols = (
        column
        for column in examples.columns
        if column not in ("user_id", *feature_names)
    )
    partitioned_df = examples.repartition(
        training_partition_count(row_count), "user_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("user_id")
    return checkpoint_dataframe(
        sorted_df.select(
            *passthrough_cols, _to_feature_vector(quantised, feature_names)
        )
    )


def _convert_mllib_tree(
    nodes_by_id: Mapping[int, Row], scale: float, feature_names: Sequence[str]
) -> Tree:
    """Convert a saved MLlib tree to a heap-indexed ``Tree`` with leaf values in log-odds."""
    tree, stack = {}, [(ROOT, nodes_by_id[0])]
    while stack:
        index, node = stack.pop()
        cover = node.impurityStats[0]
        if node.leftChild < 0:
            # A tree trained on an empty sample is a single leaf that contributes zero.
            value = scale * node.prediction if cover else 0.0
            tree[index] = Node(LEAF, 0.0, value, cover or 1.0)
        else:
            threshold = node.split.leftCategoriesOrThreshold[0]
            tree[index] = Node(
                feature_names[node.split.featureIndex], threshold, 0.0, cover
            )
            stack.append((2 * index, nodes_by_id[node.leftChild]))
            stack.append((2 * index + 1, nodes_by_id[node.rightChild]))
    return dict(sorted(tree.items()))


@dataclass(frozen=True)
class Booster:
    """A fitted classifier. If training data lacked a class, it has no model and predicts 0.5."""

    model: GBTClassificationModel | None
    params: BoostingParams
    order: Sequence[str]

    def _with_vector(self, examples: DataFrame) -> DataFrame:
        return examples.select(
            "*", _to_feature_vector(feature_array(self.order), self.order)
        )

    def with_score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to rows with features."""
        if self.model is None:
            return examples.withColumn("score", F.lit(0.5))
        score = vector_to_array("probability")[1].alias("score")
        return self.model.transform(self._with_vector(examples)).select(
            *examples.columns, score
        )

    def losses(self, examples: DataFrame) -> list[float]:
        """Return the weighted mean log loss at each boosting iteration, starting with no trees."""
        if self.model is None:
            return [math.log(2)] * (self.params.trees + 1)
        loss_rows = staged_losses(
            examples, self.ensemble(examples.sparkSession)
        ).collect()
        return [math.log(2), *(row.loss for row in sorted(loss_rows))]

    def ensemble(self, spark: SparkSession) -> Ensemble:
        """Convert the fitted trees to an ``Ensemble``, using training weight as node cover.

        Node weights are available only in MLlib's saved form, so the model is saved and read back.
        """
        if self.model is None:
            return Ensemble([])
        model_path = f"{new_scratch_folder(spark, 'booster')}/model"
        self.model.write().save(model_path)
        nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
        nodes = spark.read.parquet(f"{model_path}/data")
        for row in collect_small(nodes, "the fitted model", self.model.totalNumNodes):
            nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
        return Ensemble(
            [
                _convert_mllib_tree(
                    nodes_by_tree[tree_id], _LOG_ODDS_PER_SCORE * weight, self.order
                )
                for tree_id, weight in enumerate(self.model.treeWeights)
            ]
        )


def fit_booster(
    examples: DataFrame,
    feature_names: Sequence[str],
    params: BoostingParams,
    seed: int = SEED,
) -> Booster:
    """Fit boosted trees with logistic loss, weighting rows by ``weight``.

    ``examples`` must come from ``prepare_training_examples`` and contain both classes.
    """
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.feature_share)),
        minInstancesPerNode=_ROWS_PER_CHILD_WEIGHT * params.min_child_weight,
        minInfoGain=params.min_split_gain,
        seed=seed,
    )
    return Booster(classifier.fit(examples), params, feature_names)
