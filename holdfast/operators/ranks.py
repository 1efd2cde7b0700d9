"""Exact ranks and running totals for tables too large to sort in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.sources.scratch import materialize


def score_at_rank(
    df: DataFrame, score_column: str, rank_fn: Callable[[int], int], bins: int = 4096
) -> float | None:
    """Return the score at an exact rank in ascending order, or None if there are no rows.

    Avoids sorting the data. Each pass builds a histogram and narrows the search to the bin that
    contains the target rank, until that bin has a single value; three passes cover billions of
    uniformly distributed scores. Only the histogram is collected to the driver.

    Args:
        score_column: Name of a numeric column with values in [0, 1].
        rank_fn: Maps the row count to the zero-based target rank. Tied scores get separate ranks.
    """
    low, high, rank = 0.0, 1.0, None
    while low < high:
        histogram = (
            df.filter(f"{score_column} BETWEEN {low!r}D AND {high!r}D")
            .groupBy(
                F.expr(
                    f"width_bucket({score_column}, {low!r}D, {high!r}D, {bins}) AS bin"
                )
            )
            .agg(
                *named_columns(
                    {
                        "size": "count(*)",
                        "low": f"min({score_column})",
                        "high": f"max({score_column})",
                    }
                )
            )
            .collect()
        )
        if not histogram:
            return None
        if rank is None:
            rank = rank_fn(sum(row.size for row in histogram))
        for _, size, low, high in sorted(histogram):
            if rank < size:
                break
            rank -= size
    return low


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and a group total ``<name>_total`` for each amount.

    Rows are range-partitioned into similarly sized slices to avoid a single window partition per
    group. Each slice computes a local running total and adds the sum of the preceding slices, taken
    from an offsets table with one row per slice and group.

    Args:
        groups: Grouping columns; empty for a global running total.
        order: Sort columns that define a total order within each group.
        amounts: SQL expressions to sum, keyed by name. ``_so_far`` includes the current row.
    """
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned = df.repartitionByRange(*groups, *order)
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    slice_key = [*groups, "_slice"]

    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(
            *named_columns({name: f"sum({amount})" for name, amount in amounts.items()})
        )
        .select(
            *slice_key,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_so_far": F.expr(f"coalesce({name}_so_far, 0)")
        + F.sum(F.expr(amount)).over(slice_window)
        for name, amount in amounts.items()
    }
    # Safe to broadcast: offsets has at most one row per shuffle partition plus one per group.
    return (
        sliced.join(F.broadcast(offsets), slice_key)
        .withColumns(running_sums)
        .drop("_slice")
    )
