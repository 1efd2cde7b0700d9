"""Queries for test users' retention offers and campaign-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import (
    actions,
    campaign,
    features,
    payments,
    purchases,
    signup,
    usage,
)
from holdfast.operators.picks import most_used_models, collect_model_picks
from holdfast.plans.offers import OfferLedger, list_load_months
from holdfast.plans.scoring import ScoredUsers, build_calibrated_model, export_report
from holdfast.queries.features import training_constants
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import TEST
from holdfast.sources.roles import ATTEMPTS, GENERATIONS, PURCHASES, SUBSCRIPTIONS
from holdfast.sources.scratch import materialize, new_scratch_folder


def _with_discounts(warehouse: Warehouse, *extra_feature_dfs: DataFrame) -> DataFrame:
    feature_dfs = [
        purchases.purchase_features(warehouse.table(PURCHASES)),
        signup.subscription_features(
            warehouse.table(SUBSCRIPTIONS), warehouse.settings.tiers
        ),
        usage.usage_features(warehouse.table(GENERATIONS)),
        *extra_feature_dfs,
    ]
    ceiling = (
        training_constants(warehouse.spark, warehouse.folder).first().purchase_ceiling
    )
    return actions.with_discount(
        features.assemble(warehouse.users(), feature_dfs), ceiling
    )


def _with_recommendations(warehouse: Warehouse) -> DataFrame:
    return warehouse.recommender.recommend(
        warehouse.profiles(warehouse.recommender.models)
    )


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test user's role, experience, goal and previously used models."""
    return (
        Warehouse(spark, folder, TEST)
        .profiles()
        .select("user_id", *features.PROFILE_COLUMNS)
    )


def recommend_models(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to two untried models per test user, by goal, then role, then popularity."""
    users = _with_recommendations(Warehouse(spark, folder, TEST))
    return users.select("user_id", "model_1", "model_2")


def reengagement_action(spark: SparkSession, folder: str) -> DataFrame:
    """Build each test user's personalised re-engagement message, assuming voluntary churn."""
    warehouse = Warehouse(spark, folder, TEST)
    message = actions.reengagement_message(warehouse.settings.wordings)
    return _with_recommendations(warehouse).select(
        "user_id", message.alias("recommended_action")
    )


def loyalty_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-time loyalty discount that each test user would be offered."""
    users = _with_discounts(Warehouse(spark, folder, TEST))
    return users.select("user_id", "loyalty", "discount_pct")


def payment_recovery_action(spark: SparkSession, folder: str) -> DataFrame:
    """Build each test user's payment recovery plan, assuming involuntary churn."""
    warehouse = Warehouse(spark, folder, TEST)
    tiers = warehouse.settings.tiers
    payment_features = payments.payment_features(
        warehouse.table(ATTEMPTS), warehouse.table(PURCHASES), tiers
    )
    return _with_discounts(warehouse, payment_features).select(
        "user_id",
        "discount_pct",
        actions.recovery_step_count().alias("step_count"),
        actions.recovery_plan(warehouse.settings.wordings).alias("recommended_action"),
    )


def uplift_band(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each test user a heuristic band for the expected uplift from an intervention."""
    warehouse = Warehouse(spark, folder)
    users = actions.with_uplift(warehouse.scored(actions.UPLIFT_INPUTS).classified)
    uplift_text = actions.uplift_text(warehouse.settings.wordings).alias("uplift_score")
    return users.select("user_id", "churn_type", "risk_factors", "band", uplift_text)


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back each test user's risk, type, reasons, discount, action and uplift."""
    warehouse = Warehouse(spark, folder)
    output_folder = new_scratch_folder(spark, "report")
    return export_report(
        warehouse.tables, warehouse.ensembles, warehouse.settings, output_folder
    )


def outreach_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all flagged users for outreach, starting with those most likely to be retained."""
    scored = Warehouse(spark, folder).scored(actions.UPLIFT_INPUTS)
    return campaign.outreach_queue(scored.classified)


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate user counts, spend at risk and discounts by churn type and uplift band."""
    required_cols = (*actions.UPLIFT_INPUTS, *actions.DISCOUNT_INPUTS, "lifetime_spend")
    scored = Warehouse(spark, folder).scored(required_cols)
    return campaign.campaign_summary(
        scored.classified, scored.constants.purchase_ceiling
    )


def recommendation_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's recommendation count among voluntary churners with its user base."""
    warehouse = Warehouse(spark, folder)
    recommender = warehouse.recommender
    users = features.build_feature_table_with_profiles(
        warehouse.tables, warehouse.settings.tiers, recommender.models
    )
    classified = ScoredUsers.of(
        users, warehouse.ensembles, features.PROFILE_COLUMNS
    ).classified
    return campaign.recommendation_demand(
        recommender.recommend(classified), recommender.models
    )


def model_picks_from_usage(
    spark: SparkSession, folder: str, settings_folder: str | None = None
) -> DataFrame:
    """Return the most used models overall, per goal and per role, and save as ``model_picks``.

    An existing ``model_picks`` table in the settings folder is never overwritten.
    """
    tables = Warehouse(spark, folder).tables
    ranked_models = materialize(
        most_used_models(tables.generations, tables.quiz_answers), "most-used"
    )
    output_folder = settings_folder or new_scratch_folder(spark, "settings")
    collect_model_picks(ranked_models).write.parquet(
        f"{output_folder}/model_picks.parquet"
    )
    return ranked_models


def discount_offer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run a monthly campaign and return each test user's churn risk history.

    Each user is offered the discount at most once.
    """
    warehouse = Warehouse(spark, folder)
    ledger = OfferLedger(spark, new_scratch_folder(spark, "ledger"))
    model = build_calibrated_model(
        warehouse.tables, warehouse.ensembles, warehouse.settings
    )
    for month in list_load_months(warehouse.tables):
        ledger.run_month(month, warehouse.tables, model, warehouse.settings.tiers)
    return ledger.history()
