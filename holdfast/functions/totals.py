"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def flag_columns(conditions: Mapping[str, str]) -> list[Column]:
    """Build a 0/1 indicator column for each named SQL condition, treating null as false."""
    return named_columns(
        {name: f"if({condition}, 1, 0)" for name, condition in conditions.items()}
    )


@dataclass(frozen=True)
class AggregateSpec:
    """Count, sum, min and max aggregates, each given as a name and a SQL expression over raw rows.

    Partial aggregates merge to the same result however the table is partitioned, so one spec
    supports pre-aggregation before a join, streaming and incremental updates.
    """

    counts: Mapping[str, str] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    minima: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)

    def of_rows(self) -> list[Column]:
        """Return the expressions that aggregate raw rows."""
        return named_columns(
            {
                name: f"sum(if({condition}, 1, 0))"
                for name, condition in self.counts.items()
            }
            | {name: f"sum({expr})" for name, expr in self.sums.items()}
            | {name: f"min({expr})" for name, expr in self.minima.items()}
            | {name: f"max({expr})" for name, expr in self.maxima.items()}
        )

    def of_each_row(self) -> list[Column]:
        """Return a projection that maps each raw row to a partial aggregate, without a shuffle."""
        count_exprs = {
            name: f"if({condition}, 1L, 0L)" for name, condition in self.counts.items()
        }
        return named_columns({**count_exprs, **self.sums, **self.minima, **self.maxima})

    def merged(self) -> list[Column]:
        """Return the expressions that merge partial aggregates."""
        return named_columns(
            {name: f"sum({name})" for name in (*self.counts, *self.sums)}
            | {name: f"min({name})" for name in self.minima}
            | {name: f"max({name})" for name in self.maxima}
        )
