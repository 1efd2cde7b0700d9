"""Save and load models: tree ensembles as a table of nodes, plus JSON metadata."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.trees import LEAF, MAX_DEPTH, ROOT, Ensemble, Node, Tree
from holdfast.schema import FEATURES, STAGES
from holdfast.sources.files import HadoopFiles
from holdfast.sources.small import collect_small, create_small_table

TREE_NODES_SCHEMA = (
    "node_key string, stage string, tree_no int, node_no int,"
    " feature string, threshold double, leaf_value double, cover double"
)


@dataclass(frozen=True)
class Calibration:
    """Train cohort statistics used for scoring. The rates are None if there are no labels."""

    churn_prior: float | None
    purchase_ceiling: int
    holdout_threshold: float | None


@dataclass(frozen=True)
class ChurnModel:
    """The training artifacts used for scoring: both ensembles, feature order and calibration."""

    ensembles: Mapping[str, Ensemble]
    feature_order: Sequence[str]
    calibration: Calibration


def _validate_tree(tree: Tree, name: str) -> None:
    split_nodes = [node_no for node_no, node in tree.items() if node.feature != LEAF]
    expected = {ROOT} | {
        2 * node_no + side for node_no in split_nodes for side in (0, 1)
    }
    if expected != set(tree):
        raise ValueError(
            f"{name} has missing or stray nodes: {sorted(expected ^ set(tree))}"
        )
    if max(tree).bit_length() - 1 > MAX_DEPTH:
        raise ValueError(f"{name} is deeper than {MAX_DEPTH}")
    unknown = {tree[node_no].feature for node_no in split_nodes} - set(FEATURES)
    if unknown:
        raise ValueError(f"{name} splits on unknown features: {sorted(unknown)}")


def read_trees(spark: SparkSession, folder: str) -> dict[str, Ensemble]:
    """Read each stage's ensemble from ``<folder>/tree_nodes.parquet``, validating size and shape."""
    nodes_df = spark.read.schema(TREE_NODES_SCHEMA).parquet(
        f"{folder}/tree_nodes.parquet"
    )
    rows = collect_small(nodes_df.drop("node_key"), "tree_nodes")
    trees: dict[tuple[str, int], dict[int, Node]] = defaultdict(dict)
    for stage, tree_no, node_no, *node_fields in sorted(rows):
        trees[stage, tree_no][node_no] = Node(*node_fields)
    for (stage, tree_no), tree in trees.items():
        _validate_tree(tree, f"{stage} tree {tree_no}")
    return {
        stage: Ensemble([tree for key, tree in trees.items() if key[0] == stage])
        for stage in STAGES
    }


def tree_nodes(spark: SparkSession, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Convert the ensembles to a DataFrame with one row per node."""
    rows = (
        (f"{stage}-{tree_no}-{node_no}", stage, tree_no, node_no, *node)
        for stage, ensemble in ensembles.items()
        for tree_no, tree in enumerate(ensemble.trees)
        for node_no, node in sorted(tree.items())
    )
    return create_small_table(spark, rows, TREE_NODES_SCHEMA)


def write_trees(
    spark: SparkSession, ensembles: Mapping[str, Ensemble], folder: str
) -> None:
    """Write ensembles for ``read_trees`` to load. Existing trees are never overwritten."""
    tree_nodes(spark, ensembles).coalesce(1).write.parquet(
        f"{folder}/tree_nodes.parquet"
    )


def save_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Save a model to a new folder. ``model.json`` is written last so a partial save never loads."""
    write_trees(spark, model.ensembles, folder)
    metadata = {"feature_order": list(model.feature_order), **asdict(model.calibration)}
    HadoopFiles(spark).create_json(f"{folder}/model.json", metadata)


def load_model(spark: SparkSession, folder: str) -> ChurnModel:
    """Load a model written by ``save_model``."""
    metadata = HadoopFiles(spark).read_json(f"{folder}/model.json")
    feature_order = metadata.pop("feature_order")
    return ChurnModel(read_trees(spark, folder), feature_order, Calibration(**metadata))
