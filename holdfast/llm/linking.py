"""Cluster similar sets that share a blocking key, without an all-pairs comparison.

The input is a materialized postings table with ``key``, the set ``id`` and a ``traits`` struct:

- ``rank``: the set with the lowest rank for a key is that key's leader;
- ``size``: the size of the set;
- ``reach``: an upper bound on its overlap with any set for which this is the first shared key;
- ``sketched``, ``sketch``: the count and parity sketch of its elements that may occur in other sets.

The first pass compares each set only with the leaders of its keys, which links a group of near
duplicates in linear time. The second pass uses a tiled self-join to check all pairs that are still
in different components, so no edge that would change a component is missed.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize

SKETCH_WORDS = 8
TILE_SIDE = 256

PairVerifier = Callable[[DataFrame], DataFrame]


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Build a sketch with one bit per hash bucket, set when the bucket's element count is odd.

    The Hamming distance between two sketches is a lower bound on the sets' symmetric difference size.
    """
    n_bits = 64 * SKETCH_WORDS
    counts = np.bincount(elements.view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(counts & 1).view(np.int64)


def is_similar(
    overlap: Column, left_size: Column, right_size: Column, percent: int
) -> Column:
    """Check whether Jaccard similarity is at least ``percent``, using exact integer arithmetic."""
    return 100 * overlap.cast("long") >= percent * (
        left_size.cast("long") + right_size - overlap
    )


def both_sides(pairs: DataFrame, payloads: DataFrame, *parts: str) -> DataFrame:
    """Join each pair to the ``payload`` of both ids, as ``left_payload`` and ``right_payload``.

    An id may have one payload per value of the ``parts`` columns, in which case a pair gets one row
    per part present on both sides. The join is salted to spread skewed ids across tasks.
    """
    exploded_pairs = pairs.selectExpr(
        "left", "right", "explode(array(left, right)) AS id"
    )
    return (
        salted_join(exploded_pairs, payloads, ["id"])
        .groupBy("left", "right", *parts)
        .agg(
            F.expr("any_value(payload) FILTER (WHERE id = left) AS left_payload"),
            F.expr("any_value(payload) FILTER (WHERE id = right) AS right_payload"),
        )
        .filter("left_payload IS NOT NULL AND right_payload IS NOT NULL")
    )


def similar_components(
    postings: DataFrame, percent: int, verify: PairVerifier
) -> DataFrame:
    """Cluster similar sets that share a key. See ``connected_components`` for the output format.

    Args:
        verify: Filters distinct candidate pairs (``left`` < ``right``) to those that are similar.
    """
    leaders = postings.groupBy("key").agg(
        F.min_by(F.struct("id", "traits"), F.struct("traits.rank", "id")).alias(
            "leader"
        ),
        F.count("*").alias("members"),
    )
    leader_pairs = salted_join(
        postings, materialize(leaders.filter("members > 1"), "leaders"), ["key"]
    )
    leader_pairs = leader_pairs.select(
        F.col("leader").alias("one"), F.struct("id", "traits").alias("other")
    )
    leader_candidates = materialize(_candidates(leader_pairs, percent), "leader-pairs")
    components = connected_components(
        materialize(verify(leader_candidates), "leader-links")
    )

    assignments = postings.join(components, "id", "left")
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "id")), "placed"
    )
    new_candidates = _candidates(_cross_component_pairs(assignments), percent)
    new_candidates = materialize(
        new_candidates.join(leader_candidates, ["left", "right"], "left_anti"),
        "other-pairs",
    )
    if new_candidates.isEmpty():
        return components
    edges = verify(new_candidates).select("left", "right").union(components)
    return connected_components(materialize(edges.hint("rebalance"), "links"))


def similar_pairs(postings: DataFrame, percent: int, verify: PairVerifier) -> DataFrame:
    """Apply ``verify`` to all candidate pairs of sets that share a key and return the result."""
    singletons = postings.withColumn("component", F.col("id"))
    return verify(
        materialize(_candidates(_cross_component_pairs(singletons), percent), "pairs")
    )


def _cross_component_pairs(assignments: DataFrame) -> DataFrame:
    """Return posting pairs (``one``, ``other``) with the same key but different components.

    Only postings outside a key's largest component are joined against that key's postings.
    Large keys are split into tiles of about ``TILE_SIDE`` postings per side.
    """
    key_stats = (
        assignments.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_SIDE).alias("rows"),
            F.ceil(F.sum("count") / TILE_SIDE).alias("columns"),
        )
    )
    members = salted_join(
        assignments, materialize(key_stats.filter("rows > 0"), "open-keys"), ["key"]
    )
    posting_expr = "struct(id, traits, component, component = largest AS inside)"
    all_postings = members.selectExpr(
        "key",
        "explode(sequence(0, rows - 1)) AS tile_row",
        "pmod(xxhash64(id), columns) AS tile_column",
        f"{posting_expr} AS one",
    )
    smaller_component_postings = members.filter("component != largest").selectExpr(
        "key",
        "pmod(xxhash64(id), rows) AS tile_row",
        "explode(sequence(0, columns - 1)) AS tile_column",
        f"{posting_expr} AS other",
    )
    posting_pairs = all_postings.join(
        smaller_component_postings, ["key", "tile_row", "tile_column"]
    )
    return posting_pairs.filter("one.inside OR one.component < other.component")


def _candidates(posting_pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct id pairs whose overlap upper bound meets the similarity threshold."""
    left = F.col("one.traits")
    right = F.col("other.traits")
    sketch_xor = (
        left["sketch"][k].bitwiseXOR(right["sketch"][k]) for k in range(SKETCH_WORDS)
    )
    sketch_bound = F.shiftright(
        left["sketched"] + right["sketched"] - sum(map(F.bit_count, sketch_xor)), 1
    )
    max_overlap = F.least(left["reach"], right["reach"], sketch_bound)
    return (
        posting_pairs.filter("one.id != other.id")
        .filter(is_similar(max_overlap, left["size"], right["size"], percent))
        .selectExpr(
            "least(one.id, other.id) AS left", "greatest(one.id, other.id) AS right"
        )
        .distinct()
    )
