"""End-to-end pipeline from CSV exports to each user's churn risk, reasons and retention action."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import explain, metrics
from holdfast.operators.population import observed_classes
from holdfast.plans import scoring, training
from holdfast.plans.tuning import FULL_BUDGET, Budget
from holdfast.schema import CHURN_STAGE, COHORTS, TEST
from holdfast.session import run_concurrently
from holdfast.sources.csv_exports import Dialect, read_exports
from holdfast.sources.models import load_model
from holdfast.sources.outputs import Outputs
from holdfast.sources.scratch import materialize
from holdfast.sources.settings import Settings

log = logging.getLogger(__name__)


def _log_cohort_summary(users: DataFrame, outputs: Outputs) -> None:
    class_counts = outputs.csv(
        "class_counts", metrics.class_distribution(observed_classes(users))
    )
    rows = sorted(class_counts.collect(), key=lambda row: row.size_rank)
    for cohort in COHORTS:
        counts = {row.churn_class: row.users for row in rows if row.cohort == cohort}
        log.info("%s cohort: %d users, %s", cohort, sum(counts.values()), counts)


def run_retention(
    spark: SparkSession,
    input_folder: str,
    settings: Settings,
    output_folder: str,
    budget: Budget = FULL_BUDGET,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Train both models on the folder's train exports and score its test users.

    Writes five CSV outputs: the report (``predictions``), the status file (``churn_status``), the
    input's ``class_counts``, the ``holdout_metrics`` and the holdout's ``attribution_summary``.
    Malformed input is written to ``rejected_records``. Logs cohort sizes, the best hyperparameters
    and the thresholds. Returns the written report.

    Raises:
        IncompleteInputError: If a role or a column is missing. Raised before any processing.
    """
    outputs = Outputs(output_folder)
    tables = read_exports(spark, input_folder, dialect=dialect, outputs=outputs)
    users = materialize(
        scoring.build_user_recommendations(tables, settings), "features"
    )
    training_result = training.train(users, settings.feature_order, budget)
    model = training_result.model()
    holdout = explain.with_contributions(
        training.get_holdout_features(training_result.training),
        model.ensembles[CHURN_STAGE],
        model.feature_order,
    )
    summary = explain.attribution_summary(holdout, model.feature_order)
    test_users = users.filter(f"cohort = '{TEST}'")
    write_tasks = [
        lambda: scoring.export_predictions(test_users, model, settings, output_folder),
        lambda: outputs.csv("holdout_metrics", training_result.evaluate().coalesce(1)),
        lambda: outputs.csv("attribution_summary", summary),
        lambda: _log_cohort_summary(users, outputs),
    ]
    return run_concurrently(spark, write_tasks)[0]


def report_with_saved_model(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    settings: Settings,
    output_folder: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write the report and the status file for a folder's test exports, and return the report.

    Uses a saved model, so no training or train exports are needed.

    Raises:
        IncompleteInputError: If a role or a column is missing. Raised before anything is written.
    """
    model = load_model(spark, model_folder)
    tables = read_exports(spark, input_folder, [TEST], dialect, Outputs(output_folder))
    users = scoring.build_user_recommendations(tables, settings)
    return scoring.export_predictions(users, model, settings, output_folder)
