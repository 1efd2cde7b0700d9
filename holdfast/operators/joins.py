"""Skew-resistant joins, and semi-join filters that prune large tables before a shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.scratch import materialize
from holdfast.sources.small import broadcast_if_small, try_broadcast

MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 100_000
MAX_FILTER_WORDS = 2**22

_SAMPLED_ROWS_PER_PIECE = 100
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 6

JoinType = Literal["inner", "left", "left_anti"]


def salted_join(
    events: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = 50_000,
    how: JoinType = "inner",
) -> DataFrame:
    """Join events to a table with few rows per key, salting hot keys to reduce skew.

    Keys with more than ``rows_per_piece`` rows are detected by sampling. Their events are split
    into salt buckets of about that size, and matching lookup rows are replicated once per bucket.
    Sampling only affects partitioning, so the result is the same as an unsalted join.
    """
    fraction = min(_SAMPLED_ROWS_PER_PIECE / rows_per_piece, 1.0)
    salt_counts = (
        events.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {fraction * rows_per_piece})) AS _pieces"))
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast_if_small(salt_counts, MAX_HOT_KEYS)

    # Include the partition id to spread exact duplicates, which would otherwise share a salt.
    salt_hash = F.xxhash64(*events.columns, F.spark_partition_id())
    salted_events = events.join(hot_keys, list(keys), "left").select(
        *events.columns,
        F.pmod(salt_hash, F.expr("coalesce(_pieces, 1)")).alias("_piece"),
    )
    replicated_lookup = lookup_df.join(hot_keys, list(keys), "left").selectExpr(
        *lookup_df.columns, "explode(sequence(0L, coalesce(_pieces, 1) - 1L)) AS _piece"
    )
    return salted_events.join(replicated_lookup, [*keys, "_piece"], how).drop("_piece")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    broadcast_df = try_broadcast(table, MAX_BROADCAST_KEYS)
    if broadcast_df is None:
        return salted_join(rows, table, keys, how=how)
    return rows.join(broadcast_df, list(keys), how)


class KeyFilter:
    """Filters large tables by a set of keys, pruning unmatched rows before any shuffle.

    Small key sets are broadcast directly. For larger sets, a Bloom filter capped at
    ``MAX_FILTER_WORDS`` is broadcast, and only the rows that pass it reach the exact shuffle join.

    Args:
        keys: A DataFrame of only the key columns. Duplicates are allowed; null keys never match.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.columns
        self._keys = try_broadcast(keys.distinct(), MAX_BROADCAST_KEYS)
        self._words = None
        if self._keys is not None:
            return
        self._keys = materialize(keys.distinct(), "keys")
        n_words = min(self._keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        key_hash = f"xxhash64({', '.join(self._columns)})"
        bit_masks = (
            f"(1L << int({key_hash} >> {6 * i} & 63))" for i in range(_BITS_PER_KEY)
        )
        self._word = F.expr(f"pmod({key_hash} >> {6 * _BITS_PER_KEY}, {n_words})")
        self._bits = F.expr(" | ".join(bit_masks))
        bloom_filter = (
            self._keys.groupBy(self._word)
            .agg(F.bit_or(self._bits))
            .toDF("_word", "_set")
        )
        self._words = F.broadcast(materialize(bloom_filter, "key-filter"))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set."""
        return self._exactly(rows if self._words is None else self.screen(rows))

    def screen(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows by key without a shuffle. The result may include false positives."""
        if self._words is None:
            return self._exactly(rows)
        all_bits_set = F.col("_set").bitwiseAND(self._bits) == self._bits
        return rows.join(
            self._words, (self._word == F.col("_word")) & all_bits_set, "left_semi"
        )

    def _exactly(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._keys, self._columns, "left_semi").select(*rows.columns)
