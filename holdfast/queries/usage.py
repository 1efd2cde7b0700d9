"""Queries over the usage log."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import population, profiling, signup, survival, usage
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import user_key
from holdfast.sources.roles import GENERATIONS, ROSTER, SUBSCRIPTIONS


def clean_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage log with UTC times, numeric credits and durations, and a resolution rank."""
    return Warehouse(spark, folder).usage()


def usage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-user request volume, outcome rates, frustration, credits, variety and trend."""
    features = usage.usage_features(Warehouse(spark, folder).table(GENERATIONS))
    return features.select(*user_key(), *usage.USAGE_COLUMNS)


def activation_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the whole days from each user's subscription start to their first request."""
    warehouse = Warehouse(spark, folder)
    return usage.compute_activation_lag(
        warehouse.usage(), signup.subscription_starts(warehouse.table(SUBSCRIPTIONS))
    )


def early_usage_features(
    spark: SparkSession, folder: str, days: int = usage.ONBOARDING_DAYS
) -> DataFrame:
    """Compute usage features over each subscription's first days, to control for tenure."""
    warehouse = Warehouse(spark, folder)
    subscription_starts = signup.subscription_starts(warehouse.table(SUBSCRIPTIONS))
    return usage.aggregate_early_usage(warehouse.usage(), subscription_starts, days)


def usage_trend_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each user's activity in the first and second halves of their active period."""
    return usage.compute_usage_trend(Warehouse(spark, folder).usage())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 14-day active users, the earliest indicator of churn."""
    return usage.active_users(Warehouse(spark, folder).usage())


def model_friction(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed requests, blocked requests and user churn for each generation model."""
    warehouse = Warehouse(spark, folder)
    labelled_users = population.labelled(
        population.train_users(warehouse.table(ROSTER))
    )
    return profiling.model_friction(warehouse.usage(), labelled_users)


def signup_retention_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly usage retention by sign-up week, for retained and churned users."""
    warehouse = Warehouse(spark, folder)
    subscription_starts = signup.subscription_starts(warehouse.table(SUBSCRIPTIONS))
    return survival.retention_curves(
        warehouse.users(), subscription_starts, warehouse.usage()
    )
