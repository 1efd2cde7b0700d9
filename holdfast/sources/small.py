"""Collect and broadcast small tables, enforcing size limits."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating if they exceed ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_small(summary: DataFrame) -> DataFrame:
    """Materialize a small summary on the driver so it can be reused without recomputation."""
    rows = collect_small(summary, "a summary")
    return create_small_table(summary.sparkSession, rows, summary.schema.toDDL())


def try_broadcast(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame | None:
    """Materialize a narrow DataFrame with a broadcast hint, or return None if it is too large."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Broadcast a join input if it is small, otherwise return it unchanged for a shuffle join."""
    broadcast_df = try_broadcast(df, max_rows)
    return df if broadcast_df is None else broadcast_df
