"""Queries for cohort membership, user features and training labels."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.vectors import feature_array
from holdfast.operators import (
    features,
    population,
    purchases,
    sampling,
    scoring,
    signup,
)
from holdfast.plans import feature_store
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import TRAIN, user_key
from holdfast.sources.roles import (
    GENERATIONS,
    PURCHASES,
    QUIZZES,
    ROSTER,
    SUBSCRIPTIONS,
)
from holdfast.sources.scratch import new_scratch_folder

INITIAL_LOAD_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def first_quiz(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sign-up quizzes, keeping the first for each user."""
    return signup.first_quiz(Warehouse(spark, folder).table(QUIZZES))


def quiz_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each user's first sign-up quiz as 14 flags and a team size."""
    return signup.quiz_features(Warehouse(spark, folder).table(QUIZZES))


def subscription_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's plan tier and country tier."""
    warehouse = Warehouse(spark, folder)
    features_df = signup.subscription_features(
        warehouse.table(SUBSCRIPTIONS), warehouse.settings.tiers
    )
    return features_df.drop("subscribed_at")


def scoring_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test users to score: the roster if provided, otherwise all observed users."""
    sources = map(Warehouse(spark, folder).table, (ROSTER, GENERATIONS, SUBSCRIPTIONS))
    return population.scoring_candidates(*sources)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 54 features for every train and test user, filling missing values with zero."""
    return Warehouse(spark, folder).features()


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's feature vector in model order, with the churn label if available."""
    warehouse = Warehouse(spark, folder)
    vector = feature_array(warehouse.settings.feature_order).alias("features")
    return population.with_labels(warehouse.features()).select(
        *user_key(), vector, "churned"
    )


def feature_table_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Load the feature table as of ``cutoff``, then apply monthly upserts.

    Returns the latest snapshot, with the initial values of three features as ``base_*`` columns.
    """
    warehouse = Warehouse(spark, folder)
    tiers = warehouse.settings.tiers
    store = feature_store.FeatureStore(spark, new_scratch_folder(spark, "store"), tiers)
    feature_store.apply_incremental_loads(store, warehouse.tables, cutoff)
    rename_map = {
        name: f"base_{name}" for name in ("gen_count", "txn_count", "high_risk_country")
    }
    initial_snapshot = store.read(store.updates()[0]).select(*user_key(), *rename_map)
    return (
        store.read()
        .join(
            initial_snapshot.withColumnsRenamed(rename_map).hint("merge"),
            user_key(),
            "left",
        )
        .fillna(0, list(rename_map.values()))
    )


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train user's churn status and the two training labels derived from it."""
    users = population.train_users(Warehouse(spark, folder).table(ROSTER))
    return population.with_labels(users).drop("cohort")


def stratified_split(
    spark: SparkSession, folder: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return a stratified 80/20 split with class weights for each model stage."""
    examples = sampling.stage_examples(churn_labels(spark, folder))
    return sampling.stratified_split(examples.select("stage", "user_id", "label"), seed)


def training_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the train cohort's user counts, churn prior and purchase ceiling for scoring."""
    warehouse = Warehouse(spark, folder, TRAIN)
    users = population.train_users(warehouse.table(ROSTER))
    purchase_features = purchases.purchase_features(warehouse.table(PURCHASES))
    return scoring.training_constants(features.assemble(users, [purchase_features]))
