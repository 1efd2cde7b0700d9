"""Helpers for building small inputs and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.queries.sql import build_statement
from holdfast.session import start_session
from holdfast.sources.roles import Role
from holdfast.sources.small import create_small_table


def local_session() -> SparkSession:
    """Start a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    conf = {
        "spark.driver.memory": "4g",
        # Workers must not import the library from the working directory, as real executors cannot.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = start_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, resetting it to its default on exit."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def make_source_table(
    spark: SparkSession, role: Role, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a source table from partial rows.

    Rows default to a single train user and a sequential ``row_seq``; other missing fields are null.
    """
    columns = [field.split()[0] for field in role.table_schema.split(", ")]
    filled_rows = (
        {"cohort": "train", "user_id": "u", "row_seq": row_seq, **row}
        for row_seq, row in enumerate(rows)
    )
    return create_small_table(
        spark, ([*map(row.get, columns)] for row in filled_rows), role.table_schema
    )


def records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns of a small DataFrame into a dictionary, asserting that keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def expected(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return connect_duckdb(folder).sql(build_statement(name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _order(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual_df: DataFrame, expected_rows: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    columns = actual_df.columns
    if isinstance(expected_rows, DataFrame):
        expected_rows = expected_rows.toArrow()
    if isinstance(expected_rows, pa.Table):
        assert columns == expected_rows.column_names
        expected_rows = expected_rows.to_pylist()
    left, right = (
        sorted(
            ([_normalize_value(row[name]) for name in columns] for row in rows),
            key=_order,
        )
        for rows in (records(actual_df), expected_rows)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not mismatches
        ), f"row {actual_row[:3]} has (actual, wanted): {mismatches}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores, strict=True) if label]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if not label
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Run a query and return the name and metrics of each node in its final physical plan."""
    df.collect()
    node_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        name = node.nodeName()
        node_metrics.append(
            (
                name,
                {
                    key: metric.value()
                    for key, metric in as_java(node.metrics()).items()
                },
            )
        )
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(as_java(node.children()))
    return node_metrics


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write bytes."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
