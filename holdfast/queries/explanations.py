"""Queries that compute feature attributions for the stored churn ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import campaign, explain, sampling
from holdfast.operators.features import build_features_for_users
from holdfast.operators.population import labelled, train_users
from holdfast.plans.scoring import with_reasons
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import CHURN_STAGE, TEST, TRAIN, user_key
from holdfast.sources.roles import ROSTER
from holdfast.sources.scratch import materialize


def _explain_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    churn_ensemble = warehouse.ensembles[CHURN_STAGE]
    return explain.with_contributions(
        users, churn_ensemble, warehouse.settings.feature_order
    )


def feature_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every feature's exact Shapley contribution to each test user's churn score."""
    warehouse = Warehouse(spark, folder, TEST)
    attributions = explain.per_feature(
        _explain_users(warehouse, warehouse.features()),
        warehouse.settings.feature_order,
    )
    return attributions.drop("feature_index")


def attribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by mean absolute contribution over all labelled users."""
    warehouse = Warehouse(spark, folder, TRAIN)
    explained = _explain_users(warehouse, labelled(warehouse.features()))
    return explain.attribution_summary(explained, warehouse.settings.feature_order)


def attribution_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each feature's contribution distribution and related values for labelled users."""
    warehouse = Warehouse(spark, folder, TRAIN)
    explained = _explain_users(warehouse, labelled(warehouse.features()))
    return explain.attribution_spread(explained, warehouse.settings.feature_order)


def sampled_attribution_summary(
    spark: SparkSession, folder: str, size: int = 5000, seed: int = sampling.SEED
) -> DataFrame:
    """Estimate feature importance from a random sample when explaining all users is too costly."""
    warehouse = Warehouse(spark, folder, TRAIN)
    user_keys = materialize(
        labelled(train_users(warehouse.table(ROSTER))).select(*user_key()), "labelled"
    )
    labelled_count = user_keys.count()
    sampled_users = materialize(sampling.draw_users(user_keys, size, seed), "sample")
    explained = _explain_users(
        warehouse,
        build_features_for_users(
            sampled_users, warehouse.tables, warehouse.settings.tiers
        ),
    )
    return (
        explain.per_feature(explained, warehouse.settings.feature_order)
        .groupBy("feature")
        .agg(
            F.expr(f"{labelled_count}L AS labelled_users"),
            F.expr("count(*) AS sampled_users"),
            F.expr("avg(abs(contribution)) AS mean_abs"),
        )
    )


def top_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to three human-readable reasons for each test user's churn score."""
    warehouse = Warehouse(spark, folder, TEST)
    explained = with_reasons(
        warehouse.features(), warehouse.ensembles[CHURN_STAGE], warehouse.settings
    )
    return explain.reason_rows(explained)


def reason_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of each reason by predicted churn type."""
    warehouse = Warehouse(spark, folder)
    users = warehouse.scored(keep=None).classified
    explained = with_reasons(
        users, warehouse.ensembles[CHURN_STAGE], warehouse.settings
    )
    return campaign.reason_frequency(explained)
