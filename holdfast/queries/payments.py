"""Queries over purchases and payment attempts."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import links, payments, purchases
from holdfast.sources.roles import ATTEMPTS, PURCHASES
from holdfast.sources.settings import Settings
from holdfast.sources.tables import read_table


def _read_attempts_and_purchases(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, ATTEMPTS), read_table(spark, folder, PURCHASES)


def _load_charges_and_buyers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    attempts_df, purchases_df = _read_attempts_and_purchases(spark, folder)
    return payments.attempts_to_charges(attempts_df), links.buyers_of(purchases_df)


def _load_assigned_charges_and_rates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    charges, buyers = _load_charges_and_buyers(spark, folder)
    return payments.assign_charges(charges, buyers), payments.country_rates(
        charges, buyers
    )


def purchase_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each buyer's purchase count, spend and breakdown by purchase type."""
    return purchases.purchase_features(read_table(spark, folder, PURCHASES))


def link_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payment attempts, resolving missing user IDs from purchases."""
    return links.link_payments(*_read_attempts_and_purchases(spark, folder))


def unlinked_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempts, especially failures, that match no user and so are excluded from features."""
    return links.audit_links(*_read_attempts_and_purchases(spark, folder))


def payment_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country tiers and risk flags for every payment attempt."""
    attempts_df = read_table(spark, folder, ATTEMPTS)
    return payments.flag_attempts(attempts_df, Settings(spark, folder).tiers).select(
        "cohort",
        "transaction_id",
        "user_id",
        "bank_country_tier",
        "billing_country_tier",
        *payments.ATTEMPT_FLAGS,
    )


def country_fail_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment failure rates by billing country and flag high-risk countries per cohort."""
    return payments.country_rates(*_load_charges_and_buyers(spark, folder))


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's 17 failure, spend, card and country features."""
    tiers = Settings(spark, folder).tiers
    return payments.payment_features(
        *_read_attempts_and_purchases(spark, folder), tiers
    )


def failing_high_risk_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with failed payments and a high-risk billing country; no model is required."""
    return payments.failing_high_risk_users(
        *_load_assigned_charges_and_rates(spark, folder)
    )


def country_risk_from_train(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each test user's country-risk flag under the test and train cohort failure rates."""
    return payments.compare_country_risk_flags(
        *_load_assigned_charges_and_rates(spark, folder)
    )
