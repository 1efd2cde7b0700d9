"""Score users, compute churn thresholds and assign each user a predicted churn type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.functions.trees import Ensemble, predict_margin
from holdfast.operators.population import with_labels
from holdfast.operators.ranks import score_at_rank
from holdfast.schema import (
    CHURN_STAGE,
    INVOLUNTARY,
    NOT_CHURNED,
    TRAIN,
    TYPE_STAGE,
    VOLUNTARY,
)

# Predicted churn is involuntary if the type stage's probability is strictly above this threshold.
CHURN_TYPE_THRESHOLD = 0.5

_THRESHOLD_DECIMALS = 4


def score_users(features: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Add log-odds and probability columns for churn and involuntary churn."""
    used_features = sorted(
        ensembles[CHURN_STAGE].features | ensembles[TYPE_STAGE].features
    )
    margins = {
        "churn_margin": predict_margin(ensembles[CHURN_STAGE], used_features),
        "invol_margin": predict_margin(ensembles[TYPE_STAGE], used_features),
    }
    return features.withColumns(margins).selectExpr(
        "*",
        "1 / (1 + exp(-churn_margin)) AS churn_prob",
        "1 / (1 + exp(-invol_margin)) AS invol_prob",
    )


def training_constants(users: DataFrame) -> DataFrame:
    """One row about the train cohort, from users with ``churn_status`` and ``total_purchases``."""
    agg_exprs = {
        "train_users": "count(*)",
        "labelled_users": "count(churned)",
        "churned_users": "count_if(churned = 1)",
        "invol_users": "count_if(is_invol = 1)",
        "churn_prior": "try_divide(count_if(churned = 1), count(churned))",
        "purchase_ceiling": "greatest(max(total_purchases), 1)",
    }
    return with_labels(users.filter(f"cohort = '{TRAIN}'")).agg(
        *named_columns(agg_exprs)
    )


def holdout_threshold(holdout: DataFrame, prior: float | None) -> float | None:
    """Return the holdout's ``1 - prior`` quantile of ``churn_prob``, rounded to four decimals."""
    if prior is None:
        return None
    score = score_at_rank(
        holdout, "churn_prob", lambda n: min(int(n * (1 - prior)), n - 1)
    )
    return None if score is None else round(score, _THRESHOLD_DECIMALS)


def cutoff_rank(user_count: int, prior: float) -> int:
    """Return the zero-based rank, by descending score, of the last user flagged at this prior."""
    return min(int(user_count * prior), user_count - 1)


def cohort_threshold(cohort: DataFrame, prior: float | None) -> float | None:
    """Return the ``churn_prob`` threshold that flags the top ``prior`` fraction of the cohort."""
    if prior is None:
        return None
    return score_at_rank(cohort, "churn_prob", lambda n: n - 1 - cutoff_rank(n, prior))


def approx_cohort_threshold(
    cohort: DataFrame, user_count: int, prior: float, accuracy: int = 10_000
) -> float:
    """Approximate ``cohort_threshold`` in one pass, to within ``user_count / accuracy`` ranks."""
    quantile = (user_count - cutoff_rank(user_count, prior) - 0.5) / user_count
    return cohort.agg(F.percentile_approx("churn_prob", quantile, accuracy)).first()[0]


def strictest_threshold(*thresholds: float | None) -> float | None:
    """Return the highest non-None threshold, so a low-risk cohort is flagged below the prior rate."""
    return max(
        (threshold for threshold in thresholds if threshold is not None), default=None
    )


def classify(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``churn_type``, flagging users at or above the threshold. None flags no users."""
    is_flagged = F.col("churn_prob") >= F.lit(threshold)
    churn_type = F.expr(
        f"if(invol_prob > {CHURN_TYPE_THRESHOLD}D, '{INVOLUNTARY}', '{VOLUNTARY}')"
    )
    return scored.withColumn(
        "churn_type", F.when(is_flagged, churn_type).otherwise(NOT_CHURNED)
    )
