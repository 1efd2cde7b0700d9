"""Queries that monitor input data quality and feature distributions."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import profiling, quality
from holdfast.operators.population import labelled
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import TRAIN


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report data in each source table that features silently drop, double-count or default."""
    return quality.input_quality(Warehouse(spark, folder).tables)


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each cohort's users and those zero-filled because they are missing from a source."""
    return quality.source_coverage(Warehouse(spark, folder).tables)


def cohort_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's distribution drift between the train and test cohorts."""
    warehouse = Warehouse(spark, folder)
    return profiling.cohort_drift(
        warehouse.features(), warehouse.settings.feature_order
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min, max and approximate quantiles of every feature in both cohorts."""
    warehouse = Warehouse(spark, folder)
    return profiling.approx_quantiles(
        warehouse.features(), warehouse.settings.feature_order
    )


def feature_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Measure univariate class separation per stage to detect uninformative features or leakage."""
    warehouse = Warehouse(spark, folder, TRAIN)
    return profiling.feature_signal(
        labelled(warehouse.features()), warehouse.settings.feature_order
    )


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed churn by plan, country tier, payment risk, team size and activation lag."""
    return profiling.churn_by_segment(
        labelled(Warehouse(spark, folder, TRAIN).features())
    )
