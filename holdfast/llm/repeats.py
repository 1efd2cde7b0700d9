"""Find duplicate 64-bit keys in a large corpus and identify the first occurrence of each.

Keys are shuffled to hash buckets as packed arrays, and results are shuffled back by document the
same way, which is much cheaper than one row per key. Each task deduplicates map-side first and
sends only one occurrence to the key's bucket. This limits skew: a key present in every document
adds one entry per batch to its bucket rather than one per document.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.corpus import select_text_bytes, list_column, slices
from holdfast.llm.words import mix64, run_starts

MAX_KEYS_IN_MEMORY = 600_000

_FIRST, _LATER = 1, 2
_POSITIONS_SCHEMA = (
    "bucket int, doc_ids array<long>, places array<int>, ranks array<tinyint>"
)

Batches = Iterable[pa.RecordBatch]


class KeyBatch(NamedTuple):
    """Keys from a batch of texts, as parallel arrays of text index, position in text and value."""

    owners: np.ndarray
    places: np.ndarray
    values: np.ndarray


KeyExtractor = Callable[[list[bytes], pa.RecordBatch], KeyBatch]


def find_duplicate_keys(
    docs: DataFrame,
    keys_of: KeyExtractor,
    expected_keys: float,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Find the positions of all keys that occur more than once, within or across documents.

    Returns one row per ``doc_id`` containing a duplicate key, with the positions of first
    occurrences (``firsts``) and subsequent occurrences (``laters``). A key's first occurrence is
    the one with the lowest (``doc_id``, position).

    Args:
        keys_of: Extracts keys from a batch of texts whose rows have ``doc_id`` and
            ``extra_columns``.
        expected_keys: Estimated total key count, used to size the buckets to fit in memory.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(expected_keys / MAX_KEYS_IN_MEMORY))
    partition_keys = partial(_partition_keys, keys_of=keys_of, n_buckets=n_buckets)
    return (
        select_text_bytes(docs, *extra_columns)
        .mapInArrow(partition_keys, f"{_POSITIONS_SCHEMA}, keys array<long>")
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            partial(_find_bucket_duplicates, n_buckets=n_buckets), _POSITIONS_SCHEMA
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            _group_by_document, "doc_id long, firsts array<int>, laters array<int>"
        )
    )


def _partition_keys(
    batches: Batches, keys_of: KeyExtractor, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def partition_buffer(buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, positions, keys = map(np.concatenate, zip(*buffer))
        ranks = _rank_occurrences(keys, doc_ids, positions)
        # Known repeat occurrences need no further key comparison, so partition them by document.
        shuffle_keys = np.where(ranks == _LATER, doc_ids, keys)
        return _pack_buckets(
            shuffle_keys,
            n_buckets,
            doc_ids=doc_ids,
            places=positions,
            ranks=ranks,
            keys=keys,
        )

    buffer, n_buffered = [], 0
    for texts, rows in slices(batches):
        text_indices, positions, values = keys_of(texts, rows)
        doc_ids = rows["doc_id"].to_numpy()[text_indices]
        buffer.append((doc_ids, positions.astype(np.int32), values.view(np.int64)))
        n_buffered += len(values)
        if n_buffered >= MAX_KEYS_IN_MEMORY:
            yield partition_buffer(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield partition_buffer(buffer)


def _find_bucket_duplicates(
    batches: Batches, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    if columns := _unpack_bucket(batches):
        doc_ids, positions, ranks, keys = columns
        ranks = np.maximum(ranks, _rank_occurrences(keys, doc_ids, positions))
        doc_ids, positions, ranks = (
            column[ranks > 0] for column in (doc_ids, positions, ranks)
        )
        yield _pack_buckets(
            doc_ids, n_buckets, doc_ids=doc_ids, places=positions, ranks=ranks
        )


def _group_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    if columns := _unpack_bucket(batches):
        order = np.argsort(columns[0])
        doc_ids, positions, ranks = (column[order] for column in columns)
        starts = np.flatnonzero(run_starts(doc_ids))
        first_positions, repeat_positions = (
            list_column(
                positions[ranks == rank], np.add.reduceat(ranks == rank, starts)
            )
            for rank in (_FIRST, _LATER)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "firsts": first_positions,
                "laters": repeat_positions,
            }
        )


def _rank_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Mark each occurrence as ``_FIRST`` or ``_LATER``, or 0 if its key is unique in the input."""
    order = np.argsort(keys)
    is_repeat = ~run_starts(keys[order])
    dup_indices = order[is_repeat | np.roll(is_repeat, -1)]
    dup_indices = dup_indices[
        np.lexsort((positions[dup_indices], doc_ids[dup_indices], keys[dup_indices]))
    ]
    ranks = np.zeros(len(keys), np.int8)
    ranks[dup_indices] = np.where(run_starts(keys[dup_indices]), _FIRST, _LATER)
    return ranks


def _pack_buckets(
    shuffle_keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns by ``shuffle_keys`` into one row of arrays per non-empty bucket."""
    buckets = mix64(shuffle_keys.view(np.uint64)) % np.uint64(n_buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    sizes = np.diff(starts, append=len(order))
    list_columns = {
        name: list_column(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **list_columns}
    )


def _unpack_bucket(batches: Batches) -> list[np.ndarray]:
    """Flatten a bucket into one array per column, or return an empty list if it is empty."""
    chunks = [
        [column.flatten().to_numpy() for column in batch.columns[1:]]
        for batch in batches
    ]
    return [np.concatenate(parts) for parts in zip(*chunks)]
