"""Access to the folder of Parquet tables that the built-in queries read."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.trees import Ensemble
from holdfast.operators import features, population, scoring, usage
from holdfast.operators.picks import Recommender
from holdfast.operators.usage import Models
from holdfast.plans.scoring import ScoredUsers
from holdfast.sources import roles
from holdfast.sources.models import read_trees
from holdfast.sources.settings import Settings
from holdfast.sources.tables import SourceTables, read_table


@dataclass(frozen=True)
class Warehouse:
    """Source tables, settings, saved models and the intermediate results that queries share.

    Attributes:
        cohort: If set, the source tables are filtered to this cohort.
    """

    spark: SparkSession
    folder: str
    cohort: str | None = None

    def table(self, role: roles.Role) -> DataFrame:
        """Read the source table for a role."""
        df = read_table(self.spark, self.folder, role)
        return df.filter(f"cohort = '{self.cohort}'") if self.cohort else df

    @cached_property
    def tables(self) -> SourceTables:
        """All six source tables."""
        return SourceTables.by_role(self.table)

    @cached_property
    def settings(self) -> Settings:
        """The settings tables."""
        return Settings(self.spark, self.folder)

    @cached_property
    def ensembles(self) -> dict[str, Ensemble]:
        """The saved tree ensembles for both model stages."""
        return read_trees(self.spark, self.folder)

    @cached_property
    def recommender(self) -> Recommender:
        """A recommender using ``model_picks``, or the most used models if that table is missing."""
        return Recommender(self.settings.model_picks, self.tables)

    def usage(self) -> DataFrame:
        """Return the usage log with typed columns."""
        return usage.clean_usage(self.table(roles.GENERATIONS))

    def users(self) -> DataFrame:
        """Return the train and test users."""
        source_roles = (roles.ROSTER, roles.GENERATIONS, roles.SUBSCRIPTIONS)
        return population.population(*map(self.table, source_roles))

    def profiles(self, models: Models = None) -> DataFrame:
        """Return users with their usage features and profile."""
        generations = self.table(roles.GENERATIONS)
        quizzes = self.table(roles.QUIZZES)
        return features.profiles(self.users(), generations, quizzes, models)

    def features(self) -> DataFrame:
        """Build the feature table."""
        return features.feature_table(self.tables, self.settings.tiers)

    def scores(self) -> DataFrame:
        """Score the feature table with the saved models, for queries that read it only once."""
        return scoring.score_users(self.features(), self.ensembles)

    def scored(self, keep: Sequence[str] | None = ()) -> ScoredUsers:
        """Materialize scores with the ``keep`` features (None for all), for thresholding."""
        return ScoredUsers.of(self.features(), self.ensembles, keep)
