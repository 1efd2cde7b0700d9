"""Utilities for reading documents with bounded task memory and filtering them by id.

A document table has an integer ``doc_id`` and a ``text`` column. Operators read only these two
columns, so other column names cannot collide with internal ones. Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.words import sizes_to_offsets, run_starts
from holdfast.sources.scratch import materialize

SLICE_BYTES = 2**19
BATCH_BYTES = 2 * 2**20
MAX_BROADCAST_BYTES = 32 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_text_bytes(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes, and ``extra_cols`` as input for Python tasks.

    Spark puts up to 64 MB of text in an Arrow batch, and each batch has several off-heap copies.
    This sets the session's batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield ``(texts, rows)`` slices of about ``size`` bytes of text, without splitting a text."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [*np.flatnonzero(run_starts(offsets // size)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            rows = batch.slice(start, end - start)
            yield rows["text"].to_pylist(), rows


def map_slices(
    docs: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Sequence[Any]],
    schema: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each slice. It returns the ``schema`` columns, with any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rows in slices(batches):
            yield pa.record_batch(list(func(texts, rows)), schema=arrow_schema)

    return select_text_bytes(docs, *extra_cols).mapInArrow(map_partition, spark_schema)


def map_texts(
    docs: DataFrame, func: Callable[[list[bytes]], Sequence[Any]], schema: str
) -> DataFrame:
    """Map each row of ``docs`` to its ``doc_id`` and the columns ``func`` derives from its text."""
    return map_slices(
        docs,
        lambda texts, rows: [rows["doc_id"], *func(texts)],
        f"doc_id long, {schema}",
    )


def list_column(values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def with_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``chosen`` on ``doc_id``. Null ids never match.

    The ids are packed into a bitmap with 64 consecutive ids per row. A bitmap of up to
    ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling the texts, which covers any subset of
    67 million consecutive ids, or a million sparse ids. A larger bitmap uses a shuffle join.
    """
    return _join_bitmap(docs, chosen, "left_semi")


def without_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``chosen`` on ``doc_id``, keeping null ids. See ``with_ids``."""
    return _join_bitmap(docs, chosen, "left_anti")


def repeated(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the ``copies`` value for its ``doc_id`` in ``counts``.

    Builds one id bitmap (see ``with_ids``) per copy index.
    """
    copies = counts.select(
        F.posexplode(F.array_repeat("doc_id", "copies")).alias("copy", "doc_id")
    )
    return _join_bitmap(docs, copies, "inner", "copy")


def annotated(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Inner-join ``docs`` to the annotations in ``notes`` on ``doc_id``.

    ``notes`` must be a materialized table of numeric and ``array<int>`` columns. If it is too large
    to broadcast, ``docs`` is filtered by id first so that only matching documents are shuffled.
    """
    if _fits_broadcast(notes):
        return docs.join(F.broadcast(notes), "doc_id")
    return with_ids(docs, notes).join(notes, "doc_id")


def _fits_broadcast(df: DataFrame) -> bool:
    array_cols = (name for name, dtype in df.dtypes if dtype == "array<int>")
    row_bytes = sum(
        (4 * F.array_size(name) for name in array_cols), F.lit(16 * len(df.columns))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _join_bitmap(
    docs: DataFrame, chosen: DataFrame, how: str, *group_cols: str
) -> DataFrame:
    word_index = F.expr("bigint(doc_id) >> 6")
    mask = F.expr("1L << int(bigint(doc_id) & 63)")
    bitmap = chosen.groupBy(word_index.alias("word"), *group_cols).agg(
        F.bit_or(mask).alias("bits")
    )
    bitmap = materialize(bitmap.drop(*group_cols), "id-bitmap")
    join_condition = (word_index == bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(mask) != 0
    )
    right_side = F.broadcast(bitmap) if _fits_broadcast(bitmap) else bitmap
    return docs.join(right_side, join_condition, how).select(docs["*"])


def deduplicate_by_id(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``doc_id``, with its ``text`` and ``extra_cols``.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. Only the texts of duplicate ids are shuffled.
    """
    docs = docs.select("doc_id", "text", *extra_cols).where("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    if not duplicate_ids.count():
        return docs
    max_row = F.max(F.struct("text", *extra_cols)).alias("row")
    deduped = (
        with_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row)
        .select("doc_id", "row.*")
    )
    return without_ids(docs, duplicate_ids).union(materialize(deduped, "shared-ids"))
