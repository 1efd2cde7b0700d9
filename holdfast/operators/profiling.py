"""Feature profiling: distributions, drift between cohorts and association with churn."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.functions.totals import AggregateSpec, flag_columns, named_columns
from holdfast.functions.vectors import feature_array, feature_name
from holdfast.operators.metrics import roc_auc
from holdfast.operators.ranks import running_totals
from holdfast.operators.usage import TRAFFIC_TOTALS
from holdfast.schema import (
    CHURN_STAGE,
    INVOLUNTARY,
    TEST,
    TRAIN,
    TYPE_STAGE,
    VOLUNTARY,
    user_key,
)
from holdfast.sources.small import create_small_table

SEGMENT_FEATURES = (
    "plan_tier",
    "user_country_tier",
    "high_risk_country",
    "team_size_num",
    "days_to_first_gen",
)
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Values are compared at this precision, so floating-point summation order cannot break a tie.
_DECIMALS = 6


def _counts_by_feature_value(
    users: DataFrame, feature_names: Sequence[str], groups: Mapping[str, str]
) -> GroupedData:
    """Count each group's users per distinct feature value and group the result by feature.

    Running totals are in descending value order. A placeholder row is added for every feature so
    that it appears in the output even when there are no users.
    """
    rounded_value = F.expr(
        f"if(value = rint(value), value, bround(value, {_DECIMALS})) AS value"
    )
    value_counts = (
        users.select(
            *flag_columns(groups), feature_array(feature_names).alias("values")
        )
        .selectExpr(*groups, "posexplode_outer(values) AS (feature_index, value)")
        .groupBy("feature_index", rounded_value)
        .agg(*AggregateSpec(counts=groups).merged())
    )
    placeholders = create_small_table(
        users.sparkSession, zip(range(len(feature_names))), "feature_index int"
    )
    return (
        running_totals(
            value_counts,
            ["feature_index"],
            [F.desc("value")],
            {name: name for name in groups},
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(feature_name(feature_names))
    )


def _weighted_mean_sql(weight: str, value: str = "value") -> str:
    return f"try_divide(sum({value} * {weight}) FILTER (WHERE {weight} > 0), sum({weight}))"


def cohort_drift(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute cohort means, zero shares and the exact Kolmogorov-Smirnov distance per feature."""
    cohorts = {"train": f"cohort = '{TRAIN}'", "test": f"cohort = '{TEST}'"}
    cdf_diff = (
        "try_divide(train_so_far, train_total) - try_divide(test_so_far, test_total)"
    )
    drift_aggs = {
        "train_mean": _weighted_mean_sql("train"),
        "test_mean": _weighted_mean_sql("test"),
        "train_zero_share": _weighted_mean_sql("train", "int(value = 0)"),
        "test_zero_share": _weighted_mean_sql("test", "int(value = 0)"),
        "ks_distance": f"max(abs({cdf_diff}))",
    }
    return _counts_by_feature_value(features, feature_names, cohorts).agg(
        *named_columns(drift_aggs)
    )


def feature_signal(
    labelled_users: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute class means and exact univariate ROC-AUC per stage and feature.

    An AUC of 0.5 indicates an uninformative feature; one near 0 or 1 may indicate label leakage.
    """
    classes = {
        "stayers": "churned = 0",
        "leavers": "churned = 1",
        "voluntary": "churned = 1 AND is_invol = 0",
        "involuntary": "is_invol = 1",
    }
    stage_classes = (
        (CHURN_STAGE, "leavers", "stayers"),
        (TYPE_STAGE, "involuntary", "voluntary"),
    )
    stage_structs = ", ".join(
        f"struct('{stage}' AS stage, {_weighted_mean_sql(positives)} AS positive_mean,"
        f" {_weighted_mean_sql(negatives)} AS negative_mean, {roc_auc(positives, negatives)} AS roc_auc)"
        for stage, positives, negatives in stage_classes
    )
    return (
        _counts_by_feature_value(labelled_users, feature_names, classes)
        .agg(F.expr(f"array({stage_structs}) AS stages"))
        .selectExpr("feature", "inline_outer(stages)")
        .select("stage", "feature", "positive_mean", "negative_mean", "roc_auc")
    )


def approx_quantiles(
    features: DataFrame, feature_names: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute the exact min and max and approximate quantiles per cohort and feature.

    The relative rank error of the quantiles is at most ``1 / accuracy``.
    """
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    summary_aggs = {
        "users": "count(*)",
        "min_value": "min(value)",
        "quantiles": f"percentile_approx(value, array({probabilities}), {accuracy})",
        "max_value": "max(value)",
    }
    quantiles = named_columns(
        {name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)}
    )
    values = F.posexplode(feature_array(feature_names)).alias("feature_index", "value")
    return (
        features.select("cohort", values)
        .groupBy("cohort", "feature_index")
        .agg(*named_columns(summary_aggs))
        .select(
            "cohort",
            feature_name(feature_names),
            "users",
            "min_value",
            *quantiles,
            "max_value",
        )
    )


def churn_by_segment(
    labelled_users: DataFrame, dimensions: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Compute the observed churn rate per level of each integer feature, with lift over ``all``."""
    levels = {"all": "0", **{name: name for name in dimensions}}
    segments = ", ".join(
        f"'{dimension}', {level}" for dimension, level in levels.items()
    )
    counts = AggregateSpec(
        counts={
            "users": "true",
            "vol_users": f"churn_status = '{VOLUNTARY}'",
            "invol_users": f"churn_status = '{INVOLUNTARY}'",
        }
    )
    # Every dimension covers all users, so a window over any one of them gives the overall rate.
    dimension_window = "OVER (PARTITION BY dimension)"
    overall_rate = f"sum(vol_users + invol_users) {dimension_window} / sum(users) {dimension_window}"
    return (
        labelled_users.selectExpr(
            "churn_status", f"explode(map({segments})) AS (dimension, level)"
        )
        .groupBy("dimension", "level")
        .agg(*counts.of_rows())
        .selectExpr("*", "(vol_users + invol_users) / users AS churn_rate")
        .selectExpr("*", f"try_divide(churn_rate, {overall_rate}) AS lift")
    )


def model_friction(usage: DataFrame, labelled_users: DataFrame) -> DataFrame:
    """Compute request outcome shares and the voluntary churn rate per generation model."""
    user_totals = (
        usage.filter("generation_type IS NOT NULL")
        .groupBy("generation_type", *user_key())
        .agg(*TRAFFIC_TOTALS.of_rows())
    )
    model_aggs = {
        "requests": "sum(requests)",
        "completed_share": "sum(completed_count) / sum(requests)",
        "failed_share": "sum(failed_count) / sum(requests)",
        "nsfw_share": "sum(nsfw_count) / sum(requests)",
        "total_credits": "sum(total_credits)",
        "labelled_users": "count(churn_status)",
        "vol_churn_rate": f"avg(int(churn_status = '{VOLUNTARY}'))",
    }
    return (
        user_totals.join(labelled_users.hint("merge"), user_key(), "left")
        .groupBy("generation_type")
        .agg(*named_columns(model_aggs))
    )
