"""The feature table: one zero-filled row of 54 features per user."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import payments, purchases, signup, usage
from holdfast.operators.joins import KeyFilter
from holdfast.operators.population import population
from holdfast.operators.usage import Models
from holdfast.schema import COHORT_SCOPE, FEATURES, TEST, Scope, user_join_key
from holdfast.session import run_concurrently
from holdfast.sources.settings import Tiers
from holdfast.sources.tables import SourceTables

PROFILE_COLUMNS = ("role", "experience", "first_feature", "used_models")


def assemble(
    users: DataFrame,
    feature_groups: Iterable[DataFrame],
    scope: Scope = COHORT_SCOPE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join per-user feature groups onto ``users`` and fill missing features with zero.

    Each group is already partitioned by user after its aggregation, so sort-merge joins combine
    them without another shuffle, and nothing that grows with the data is broadcast.

    Args:
        users: One row per user. All of its columns are preserved.
        feature_groups: DataFrames with at most one row per user. Any subset of groups is allowed.
        keep: Additional columns from the groups to pass through alongside the features.
    """
    joined = users
    for group_df in feature_groups:
        group_cols = [column for column in group_df.columns if column in FEATURES]
        joined = joined.join(
            group_df.hint("merge"), user_join_key(scope), "left"
        ).fillna(0, group_cols)
    if {"first_gen_at", "subscribed_at"} <= set(joined.columns):
        # A user has no requests or a plan tier of 0 only if missing from that feature group.
        has_usage_and_plan = F.expr("requests > 0 AND plan_tier > 0")
        days_to_first_gen = F.when(
            has_usage_and_plan, usage.days_to_first_generation()
        ).otherwise(0)
        joined = joined.withColumn("days_to_first_gen", days_to_first_gen)
    feature_cols = [feature for feature in FEATURES if feature in joined.columns]
    return joined.selectExpr(*users.columns, *feature_cols, *keep)


def build_account_features(tables: SourceTables, tiers: Tiers) -> list[DataFrame]:
    """Build the feature groups that do not depend on usage: payments, purchases, plan and quiz.

    The payment builder runs a job to find high-risk countries; the others are planned concurrently.
    """
    scope = tables.scope
    attempts = tables.payment_attempts
    builders = [
        lambda: payments.payment_features(attempts, tables.purchases, tiers, scope),
        lambda: purchases.purchase_features(tables.purchases, scope),
        lambda: signup.subscription_features(tables.subscriptions, tiers, scope),
        lambda: signup.quiz_features(tables.quiz_answers, scope),
    ]
    return run_concurrently(attempts.sparkSession, builders)


def feature_table(
    tables: SourceTables, tiers: Tiers, keep: Sequence[str] = (), models: Models = None
) -> DataFrame:
    """The user key, ``churn_status`` and all features of every train and test user."""
    scope = tables.scope
    generations = tables.generations
    builders = [
        lambda: build_account_features(tables, tiers),
        lambda: usage.usage_features(generations, scope, models),
        lambda: population(
            tables.user_roster, generations, tables.subscriptions, scope
        ),
    ]
    account_dfs, usage_df, users = run_concurrently(generations.sparkSession, builders)
    return assemble(users, [*account_dfs, usage_df], scope, keep)


def build_features_for_users(
    users: DataFrame, tables: SourceTables, tiers: Tiers
) -> DataFrame:
    """Build features for the given user keys. Payments are read in full to compute country risk."""
    filter_to_users = KeyFilter(users).keep
    filtered_tables = replace(
        tables.map_user_tables(filter_to_users),
        generations=filter_to_users(tables.generations),
    )
    usage_df = usage.usage_features(filtered_tables.generations, tables.scope)
    return assemble(
        users, [*build_account_features(filtered_tables, tiers), usage_df], tables.scope
    )


def build_feature_table_with_profiles(
    tables: SourceTables, tiers: Tiers, models: Models = None
) -> DataFrame:
    """Build the feature table with each test user's profile, scanning the usage log only once."""
    users = feature_table(tables, tiers, ["used_models"], models)
    return signup.with_profile(users, tables.quiz_answers.filter(f"cohort = '{TEST}'"))


def profiles(
    users: DataFrame,
    generations: DataFrame,
    quiz_answers: DataFrame,
    models: Models = None,
) -> DataFrame:
    """Add usage features and profile columns to ``users``, for jobs that need no other features."""
    usage_df = usage.usage_features(generations, models=models)
    return signup.with_profile(
        assemble(users, [usage_df], keep=["used_models"]), quiz_answers
    )
