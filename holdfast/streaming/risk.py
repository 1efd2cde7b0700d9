"""Streaming churn scoring for test users as new usage events arrive."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.functions.trees import Ensemble
from holdfast.operators import features, population
from holdfast.operators.scoring import score_users
from holdfast.operators.usage import days_to_first_generation
from holdfast.schema import FEATURES, TEST, USAGE_FEATURES, user_join_key
from holdfast.sources.batch_table import BatchTable, latest_per_key
from holdfast.sources.roles import GENERATIONS
from holdfast.sources.settings import Tiers
from holdfast.sources.small import create_small_table
from holdfast.sources.tables import SourceTables
from holdfast.streaming.job import StreamJob, consume_and_append
from holdfast.streaming.usage import aggregate_running_usage

# Spark micro-batch IDs start at 0, so -1 precedes all of them.
_BASELINE_BATCH_ID = -1


def _get_candidate_users(tables: SourceTables) -> DataFrame:
    """Return current test users (``member``) and users who would qualify by making a request.

    If a test user list exists, only listed users are returned. Otherwise any user can appear in
    the stream, and a placeholder row with a null ID represents users missing from all other tables.
    """
    if population.has_test_list(tables.user_roster):
        members, other_sources = tables.user_roster, []
    else:
        spark = tables.user_roster.sparkSession
        placeholder = create_small_table(
            spark, [(TEST, None)], "cohort string, user_id string"
        )
        members = tables.subscriptions
        other_sources = [
            tables.purchases,
            tables.payment_attempts,
            tables.quiz_answers,
            placeholder,
        ]
    user_dfs = [
        members.filter("user_id IS NOT NULL").selectExpr(
            *user_join_key(), "true AS member"
        )
    ]
    user_dfs += [
        table.selectExpr(*user_join_key(), "false AS member") for table in other_sources
    ]
    grouped_users = reduce(DataFrame.union, user_dfs).groupBy(*user_join_key())
    return grouped_users.agg(F.expr("any(member) AS member"))


class RiskScoreStream(StreamJob):
    """Maintains each test user's current churn scores alongside their zero-usage baseline score.

    ``prepare`` stores each user's account features, which do not depend on usage. Each micro-batch
    joins users with updated usage to those features, rescores them and upserts the results.
    """

    inputs = (GENERATIONS,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, ensembles: Mapping[str, Ensemble]
    ):
        super().__init__(spark, folder, latest_per_key("user_id"))
        self._ensembles = ensembles
        self._accounts = BatchTable(spark, f"{folder}/accounts")
        self._usage = BatchTable(spark, f"{folder}/usage", latest_per_key("user_id"))

    def prepare(self, tables: SourceTables, tiers: Tiers) -> None:
        """Write each test user's zero-usage baseline score, unless the baseline already exists.

        Does not read the usage log in ``tables``.
        """
        if self.table.has(_BASELINE_BATCH_ID):
            return
        tables = tables.cohort(TEST)
        feature_blocks = features.build_account_features(tables, tiers)
        accounts = features.assemble(
            _get_candidate_users(tables), feature_blocks, keep=["subscribed_at"]
        )
        usage_features = (*USAGE_FEATURES, "days_to_first_gen")
        zero_columns = named_columns(
            {name: f"cast(0 AS {FEATURES[name]})" for name in usage_features}
        )
        scored = score_users(
            accounts.select("*", *zero_columns), self._ensembles
        ).selectExpr(
            *accounts.columns,
            "churn_prob AS initial_prob",
            "invol_prob AS initial_invol_prob",
        )
        self._accounts.replace(_BASELINE_BATCH_ID, scored)
        members = self._accounts.read().filter("member")
        initial_scores = members.selectExpr(
            "user_id",
            "initial_prob",
            "0L AS gen_count",
            "initial_prob AS churn_prob",
            "initial_invol_prob AS invol_prob",
        )
        self.table.append(_BASELINE_BATCH_ID, initial_scores)

    @cached_property
    def _stranger(self) -> Row | None:
        """Default account features for stream-only users, or None if a test user list exists."""
        placeholder = self._accounts.read().filter("user_id IS NULL")
        return placeholder.drop(*user_join_key(), "subscribed_at").first()

    def changes(self, generations: DataFrame) -> DataFrame:
        return aggregate_running_usage(generations.filter(f"cohort = '{TEST}'"))

    def store(self, batch_id: int, changes: DataFrame) -> None:
        # Writing the changes first gives Spark their size. If they are small enough to broadcast,
        # the accounts table is scanned without a shuffle.
        consume_and_append(self._usage, batch_id, changes)
        usage_updates = self._usage.added_by(batch_id)
        accounts = self._accounts.read()
        if self._stranger is None:
            users = usage_updates.join(accounts, user_join_key())
        else:
            matched_accounts = accounts.join(
                usage_updates, user_join_key(), "left_semi"
            )
            users = usage_updates.join(
                matched_accounts, user_join_key(), "left"
            ).fillna(self._stranger.asDict())
        lag_days = F.when(
            F.expr("plan_tier > 0"), days_to_first_generation()
        ).otherwise(0)
        scored = score_users(
            users.withColumn("days_to_first_gen", lag_days), self._ensembles
        )
        self.table.append(
            batch_id,
            scored.select(
                "user_id", "initial_prob", "gen_count", "churn_prob", "invol_prob"
            ),
        )
