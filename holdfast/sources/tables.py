"""The six source tables, read from Parquet with explicit schemas."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schema import COHORT_SCOPE, Scope
from holdfast.sources.roles import ROLES, Role


def read_table(spark: SparkSession, folder: str, role: Role) -> DataFrame:
    """Read a role's source table from ``<folder>/<table>.parquet``."""
    return spark.read.schema(role.table_schema).parquet(
        f"{folder}/{role.table}.parquet"
    )


@dataclass(frozen=True)
class SourceTables:
    """The raw inputs of the feature table, independent of their source format."""

    user_roster: DataFrame
    generations: DataFrame
    subscriptions: DataFrame
    purchases: DataFrame
    payment_attempts: DataFrame
    quiz_answers: DataFrame
    scope: Scope = COHORT_SCOPE

    @classmethod
    def by_role(
        cls, loader: Callable[[Role], DataFrame], scope: Scope = COHORT_SCOPE
    ) -> "SourceTables":
        """Build the source tables by calling ``loader`` for each role."""
        return cls(**{role.table: loader(role) for role in ROLES}, scope=scope)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SourceTables":
        """Read all six Parquet tables from a folder."""
        return cls.by_role(lambda role: read_table(spark, folder, role))

    def of(self, role: Role) -> DataFrame:
        """Return the table for a role."""
        return getattr(self, role.table)

    def cohort(self, *names: str) -> "SourceTables":
        """Filter all tables to the given cohorts. A cohort's features depend only on its own rows."""
        cohort_filter = F.col("cohort").isin(*names)
        return self.by_role(
            lambda role: self.of(role).filter(cohort_filter), self.scope
        )

    def where_events(self, condition: Column) -> "SourceTables":
        """Filter the three event logs, leaving the per-user tables unchanged."""
        event_roles = (role for role in ROLES if not role.ordered)
        return replace(
            self,
            **{role.table: self.of(role).filter(condition) for role in event_roles},
        )

    def map_user_tables(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "SourceTables":
        """Apply ``transform`` to the three per-user tables, leaving the event logs unchanged."""
        per_user_roles = (role for role in ROLES if role.ordered)
        return replace(
            self, **{role.table: transform(self.of(role)) for role in per_user_roles}
        )

    def load_times(self) -> DataFrame:
        """Return the ``loaded_at`` timestamp of every row in the three event logs."""
        timestamp_dfs = (
            self.of(role).select("loaded_at") for role in ROLES if not role.ordered
        )
        return reduce(DataFrame.union, timestamp_dfs)
