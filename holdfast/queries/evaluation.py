"""Queries that evaluate the stored ensembles on labelled users, all unseen during training."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import metrics, scoring
from holdfast.operators.population import labelled
from holdfast.operators.sampling import stage_examples
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import NOT_CHURNED, TRAIN
from holdfast.sources.scratch import materialize

ALL_PLAN_TIERS = -1


def _score_labelled_users(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, folder, TRAIN)
    return scoring.score_users(labelled(warehouse.features()), warehouse.ensembles)


def _classify_holdout(spark: SparkSession, folder: str) -> DataFrame:
    scored = Warehouse(spark, folder, TRAIN).scored()
    return scoring.classify(scored.holdout, scored.holdout_threshold)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for both stages, per class and averaged."""
    prediction_exprs = (
        f"churn_type != '{NOT_CHURNED}'",
        f"invol_prob > {scoring.CHURN_TYPE_THRESHOLD}D",
    )
    examples = stage_examples(
        _classify_holdout(spark, folder), predicted=prediction_exprs
    )
    return metrics.classification_report_rows(metrics.stage_confusion_counts(examples))


def two_stage_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three-class confusion matrix for the end-to-end two-stage classifier."""
    return metrics.two_stage_confusion(_classify_holdout(spark, folder))


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC-AUC and average precision for both stages."""
    examples = stage_examples(
        _score_labelled_users(spark, folder), score=("churn_prob", "invol_prob")
    )
    return metrics.fill_missing_stages(
        metrics.ranking_metrics(examples), ["positives", "negatives"]
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stage's ROC-AUC per plan tier and overall (tier -1) for low-cost monitoring."""
    examples = stage_examples(
        _score_labelled_users(spark, folder), score=("churn_prob", "invol_prob")
    )
    tier_expr = f"explode(array(plan_tier, {ALL_PLAN_TIERS})) AS plan_tier"
    tier_examples = materialize(
        examples.selectExpr("stage", tier_expr, "label", "score"), "examples"
    )
    return metrics.approx_roc_auc(tier_examples, ["stage", "plan_tier"])


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves over all possible thresholds."""
    margin_cols = ("churn_margin", "invol_margin")
    return metrics.threshold_sweep(
        stage_examples(_score_labelled_users(spark, folder), score=margin_cols)
    )


def risk_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted risk with observed churn by score decile, including cumulative gains."""
    return metrics.risk_deciles(Warehouse(spark, folder, TRAIN).scored().holdout)
