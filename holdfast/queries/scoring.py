"""Queries that score users with the stored ensembles and classify them by churn type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import metrics, report, scoring
from holdfast.operators.calibration import calibrate
from holdfast.operators.population import observed_classes, with_labels
from holdfast.plans.scoring import select_classification_columns, export_status
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import TEST, TRAIN, user_key
from holdfast.sources.scratch import new_scratch_folder


def score_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's log-odds and probability of churn and of involuntary churn."""
    scores = Warehouse(spark, folder).scores()
    return scores.select(
        *user_key(), "churn_margin", "churn_prob", "invol_margin", "invol_prob"
    )


def calibrate_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's raw churn score and a probability calibrated to observed churn."""
    scored = Warehouse(spark, folder).scored()
    return calibrate(scored.rows.select(*user_key(), "churn_prob"), scored.holdout)


def decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn threshold from exact score ranks.

    The fraction of users flagged is approximately the training churn rate or lower.
    """
    scored = Warehouse(spark, folder).scored()
    threshold = scored.threshold
    constants = {
        "churn_prior": scored.constants.churn_prior,
        "holdout_threshold": scored.holdout_threshold,
        "cohort_threshold": scored.cohort_threshold,
        "threshold": threshold,
    }
    return with_labels(scored.rows).agg(
        F.expr("count(churned) AS holdout_users"),
        F.expr(f"count_if(cohort = '{TEST}') AS test_users"),
        *(F.lit(value).cast("double").alias(name) for name, value in constants.items()),
    )


def approx_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the test cohort's churn threshold with a single-pass quantile sketch.

    Also returns the exact number of users flagged at that threshold.
    """
    scored = Warehouse(spark, folder).scored()
    user_count = scored.test.count()
    prior = scored.constants.churn_prior
    target_rank = threshold = None
    if user_count and prior is not None:
        target_rank = scoring.cutoff_rank(user_count, prior)
        threshold = scoring.approx_cohort_threshold(scored.test, user_count, prior)
    return scored.test.agg(
        F.expr("count(*) AS test_users"),
        F.lit(prior).cast("double").alias("churn_prior"),
        F.lit(target_rank).cast("bigint").alias("target_position"),
        F.lit(threshold).cast("double").alias("cohort_threshold"),
        F.count_if(F.col("churn_prob") >= F.lit(threshold)).alias("flagged_users"),
    )


def classify_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test users as retained, voluntary churn or involuntary churn (failed payments)."""
    return select_classification_columns(Warehouse(spark, folder).scored().classified)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the class distributions of the training labels and the test cohort predictions."""
    scored = Warehouse(spark, folder).scored()
    observed = observed_classes(scored.rows.filter(f"cohort = '{TRAIN}'"))
    predicted = scored.classified.select("cohort", "churn_type")
    return metrics.class_distribution(observed.union(predicted))


def churn_status_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the two-column status file for downstream systems and read it back."""
    warehouse = Warehouse(spark, folder)
    output_folder = new_scratch_folder(spark, "status")
    return export_status(
        warehouse.tables, warehouse.ensembles, warehouse.settings, output_folder
    )


def status_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the predicted status of the ten lowest user IDs before publishing."""
    return report.preview(
        report.status_rows(Warehouse(spark, folder).scored().classified)
    )
