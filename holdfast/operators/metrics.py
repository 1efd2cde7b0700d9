"""Model evaluation metrics for classification, ranking and calibration.

Most functions take *examples*: rows with a ``stage``, a 0/1 ``label``, and a ``score`` or a
boolean ``predicted``. Window functions in this module run over fixed-size aggregates, such as nine
confusion matrix cells or ten deciles, never over user-level rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import AggregateSpec, named_columns
from holdfast.operators.ranks import running_totals
from holdfast.schema import CHURN_TYPES, STAGES
from holdfast.sources.small import materialize_small, create_small_table

OUTCOMES = AggregateSpec(
    counts={
        "tp": "label = 1 AND predicted",
        "fp": "label = 0 AND predicted",
        "fn": "label = 1 AND NOT predicted",
        "tn": "label = 0 AND NOT predicted",
    }
)

_CLASS_SIZES = AggregateSpec(
    counts={"positives": "label = 1", "negatives": "label = 0"}
)


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio(tp, f"{tp} + {fp}"),
        "recall": ratio(tp, f"{tp} + {fn}"),
        "f1": ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "support": f"({tp} + {fn})",
    }


_CLASS_0 = _class_metrics("tn", "fn", "fp")
_CLASS_1 = _class_metrics("tp", "fp", "fn")
_EXAMPLE_COUNT = "tp + fp + fn + tn"


def _average_metrics(weight_0: str, weight_1: str) -> dict[str, str]:
    means = {
        name: ratio(
            f"{weight_0} * {_CLASS_0[name]} + {weight_1} * {_CLASS_1[name]}",
            f"{weight_0} + {weight_1}",
        )
        for name in ("precision", "recall", "f1")
    }
    return {**means, "support": _EXAMPLE_COUNT}


_REPORT_ROWS = {
    "class_0": _CLASS_0,
    "class_1": _CLASS_1,
    "macro": _average_metrics("1", "1"),
    "weighted": _average_metrics(_CLASS_0["support"], _CLASS_1["support"]),
}

# Classifier summary metrics, as SQL expressions over the OUTCOMES counts.
SUMMARY_METRICS = {
    "accuracy": ratio("tp + tn", _EXAMPLE_COUNT),
    "precision": _CLASS_1["precision"],
    "recall": _CLASS_1["recall"],
    "f1": _CLASS_1["f1"],
    "macro_f1": _REPORT_ROWS["macro"]["f1"],
    "weighted_f1": _REPORT_ROWS["weighted"]["f1"],
}


def fill_missing_stages(
    stage_metrics: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each missing stage, with zero counts and nulls in the other columns."""
    stages = create_small_table(stage_metrics.sparkSession, zip(STAGES), "stage string")
    return stages.join(stage_metrics, "stage", "left").fillna(0, list(count_columns))


def stage_confusion_counts(examples: DataFrame) -> DataFrame:
    """Count true and false positives and negatives for each stage."""
    counts = examples.groupBy("stage").agg(*OUTCOMES.of_rows())
    return fill_missing_stages(counts, list(OUTCOMES.counts))


def classification_report_rows(confusion_counts: DataFrame) -> DataFrame:
    """Compute per-class, macro and weighted metrics from ``stage_confusion_counts``."""
    row_structs = (
        f"struct('{line}' AS line, {', '.join(f'{sql} AS {name}' for name, sql in metrics.items())})"
        for line, metrics in _REPORT_ROWS.items()
    )
    return confusion_counts.selectExpr(
        "stage",
        f"inline(array({', '.join(row_structs)}))",
        f"{SUMMARY_METRICS['accuracy']} AS accuracy",
    )


def _cumulative_class_counts(examples: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count each class per distinct score and add running totals in descending score order."""
    score_counts = examples.groupBy(*groups, "score").agg(*_CLASS_SIZES.of_rows())
    amounts = {"positives": "positives", "negatives": "negatives"}
    return running_totals(score_counts, groups, [F.desc("score")], amounts)


def roc_auc(positives: str = "positives", negatives: str = "negatives") -> str:
    """Build a SQL aggregate for ROC-AUC from cumulative class counts in descending score order.

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half.
    The running total gives the positives ranked above each score, which avoids a pairwise join.
    """
    concordant_pairs = f"sum({negatives} * ({positives}_so_far - {positives} / 2))"
    return (
        f"try_divide({concordant_pairs}, double(sum({positives})) * sum({negatives}))"
    )


def ranking_metrics(
    examples: DataFrame, groups: Sequence[str] = ("stage",)
) -> DataFrame:
    """Compute class counts, exact ROC-AUC and exact average precision for each non-empty group."""
    precision = "positives_so_far / (positives_so_far + negatives_so_far)"
    metric_aggs = {
        "roc_auc": roc_auc(),
        "average_precision": f"try_divide(sum({precision} * positives), sum(positives))",
    }
    cumulative_counts = _cumulative_class_counts(examples, groups)
    return cumulative_counts.groupBy(*groups).agg(
        *_CLASS_SIZES.merged(), *named_columns(metric_aggs)
    )


def approx_roc_auc(
    examples: DataFrame,
    groups: Sequence[str],
    tolerance: float = 0.005,
    bins: int = 8192,
) -> DataFrame:
    """Estimate ROC-AUC within ``tolerance`` for a few groups, in one pass without sorting examples.

    Scores in [0, 1] are bucketed into equal-width bins. Only pairs in the same bin contribute
    error, at most half a pair each, and this bound is computed with the estimate. Falls back to the
    exact metrics if the scores are so concentrated that the bound exceeds ``tolerance``.
    """
    cumulative_window = f"OVER (PARTITION BY {', '.join(groups)} ORDER BY bin DESC)"
    ambiguous_pairs = "sum(if(mixed, double(positives) * negatives, 0))"
    metric_aggs = {
        "roc_auc": roc_auc(),
        "error": ratio(ambiguous_pairs, "2D * sum(positives) * sum(negatives)"),
    }
    estimates = materialize_small(
        examples.groupBy(*groups, F.expr(f"floor(score * {bins}) AS bin"))
        .agg(*_CLASS_SIZES.of_rows(), F.expr("min(score) < max(score) AS mixed"))
        .selectExpr("*", f"sum(positives) {cumulative_window} AS positives_so_far")
        .groupBy(*groups)
        .agg(*_CLASS_SIZES.merged(), *named_columns(metric_aggs))
    )
    if estimates.filter(F.col("error") > tolerance).isEmpty():
        return estimates.drop("error")
    return ranking_metrics(examples, groups).drop("average_precision")


def threshold_sweep(examples: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curves, one row per stage and distinct log-odds score."""
    return (
        _cumulative_class_counts(examples, ["stage"])
        .withColumnsRenamed({"positives_so_far": "tp", "negatives_so_far": "fp"})
        .selectExpr("*", "positives_total - tp AS fn")
        .selectExpr(
            "stage",
            "score AS margin",
            "1 / (1 + exp(-score)) AS threshold",
            "tp",
            "fp",
            f"{SUMMARY_METRICS['precision']} AS precision",
            f"{SUMMARY_METRICS['recall']} AS recall",
            f"{ratio('fp', 'negatives_total')} AS false_positive_rate",
            f"{SUMMARY_METRICS['f1']} AS f1",
        )
    )


def two_stage_confusion(predictions: DataFrame) -> DataFrame:
    """True ``churn_status`` against predicted ``churn_type``: always nine rows, with shares."""
    empty_cells = create_small_table(
        predictions.sparkSession,
        product(CHURN_TYPES, CHURN_TYPES, [0]),
        "actual string, predicted string, users bigint",
    )
    class_f1 = ratio("2 * users", "actual_users + predicted_users")
    weighted_f1_sum = (
        f"sum(if(actual = predicted, actual_users * {class_f1}, 0)) OVER ()"
    )
    return (
        empty_cells.union(predictions.selectExpr("churn_status", "churn_type", "1L"))
        .groupBy("actual", "predicted")
        .agg(F.expr("sum(users) AS users"))
        .selectExpr(
            "*",
            "sum(users) OVER () AS all_users",
            "sum(users) OVER (PARTITION BY actual) AS actual_users",
            "sum(users) OVER (PARTITION BY predicted) AS predicted_users",
        )
        .selectExpr(
            "actual",
            "predicted",
            "users",
            f"{ratio('users', 'actual_users')} AS share_of_actual",
            f"{ratio('users', 'predicted_users')} AS share_of_predicted",
            f"{ratio(weighted_f1_sum, 'all_users')} AS weighted_f1",
        )
    )


def risk_deciles(holdout: DataFrame) -> DataFrame:
    """Compare predicted and observed churn per decile of labelled users; decile 1 is riskiest."""
    ranked = running_totals(
        holdout.select("user_id", "churn_prob", "churned"),
        groups=[],
        order=[F.desc("churn_prob"), F.asc("user_id")],
        amounts={"users": "1"},
    )
    decile_aggs = {
        "users": "count(*)",
        "churners": "sum(churned)",
        "min_prob": "min(churn_prob)",
        "avg_prob": "avg(churn_prob)",
        "churn_rate": "sum(churned) / count(*)",
    }
    cumulative_churners = "sum(churners) OVER (ORDER BY decile)"
    return (
        ranked.groupBy(
            F.expr("int(10 * (users_so_far - 1) div users_total) + 1 AS decile")
        )
        .agg(*named_columns(decile_aggs))
        .selectExpr(
            "*",
            "try_divide(churn_rate, sum(churners) OVER () / sum(users) OVER ()) AS lift",
            f"try_divide({cumulative_churners}, sum(churners) OVER ()) AS captured_share",
        )
    )


def class_distribution(classes: DataFrame) -> DataFrame:
    """Count users per ``cohort`` and ``churn_class``, with share and rank within the cohort."""
    return (
        classes.groupBy("cohort", "churn_class")
        .agg(F.expr("count(*) AS users"))
        .selectExpr(
            "*",
            "users / sum(users) OVER (PARTITION BY cohort) AS share",
            "row_number() OVER (PARTITION BY cohort ORDER BY users DESC, churn_class) AS size_rank",
        )
    )
