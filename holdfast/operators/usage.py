"""Per-user features from the usage log: volume, outcomes, credits, model diversity and timing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.lookups import encode_ordinal
from holdfast.functions.parsing import (
    MICROS_PER_DAY,
    parse_number,
    parse_timestamp,
    utc_day,
)
from holdfast.functions.totals import AggregateSpec, named_columns
from holdfast.operators.joins import salted_join
from holdfast.schema import COHORT_SCOPE, Scope, user_join_key, user_key

# Ordinal encoding of the requested resolution; other resolutions default to 0.
RESOLUTION_RANKS = {
    "480": 1,
    "480p": 1,
    "720": 2,
    "720p": 2,
    "768": 2,
    "1080": 3,
    "1080p": 3,
}

# Allowlist of models for ``used_models``, which bounds the array's size; None includes all models.
Models = Sequence[str] | None

ONBOARDING_DAYS = 14
MIN_REQUESTS_FOR_TREND = 6
BLOCKED_REQUEST_WEIGHT = 1.5

_OUTCOMES = {
    "completed_count": "status = 'completed'",
    "failed_count": "status = 'failed'",
    "nsfw_count": "status = 'nsfw'",
}

TRAFFIC_TOTALS = AggregateSpec(
    counts={"requests": "true", **_OUTCOMES}, sums={"total_credits": "credit_cost"}
)

USAGE_TOTALS = AggregateSpec(
    counts={**TRAFFIC_TOTALS.counts, "gen_count": "generation_id IS NOT NULL"},
    sums={
        **TRAFFIC_TOTALS.sums,
        "resolution_sum": "resolution_rank",
        "duration_sum": "duration",
    },
    minima={"first_gen_at": "created_at"},
    maxima={"max_resolution": "resolution_rank", "max_duration": "duration"},
)

# SQL expression for each usage feature, over a user's USAGE_TOTALS and model count. gen_trend splits
# requests in half by count, not by time; use `compute_usage_trend` to detect declining usage.
USAGE_COLUMNS = {
    "gen_count": "gen_count",
    "completed_count": "completed_count",
    "failed_count": "failed_count",
    "nsfw_count": "nsfw_count",
    "completion_rate": "completed_count / greatest(gen_count, 1)",
    "nsfw_rate": "nsfw_count / greatest(gen_count, 1)",
    "fail_rate_gen": "failed_count / greatest(gen_count, 1)",
    "avg_credit_cost": "total_credits / requests",
    "total_credits": "total_credits",
    "unique_models": "bigint(unique_models)",
    "gen_trend": (
        f"if(requests < {MIN_REQUESTS_FOR_TREND}, 1D, ceil(requests / 2) / floor(requests / 2))"
    ),
    "frustration_score": (
        f"({BLOCKED_REQUEST_WEIGHT}D * nsfw_count + failed_count) / greatest(gen_count, 1)"
    ),
    "avg_resolution": "resolution_sum / requests",
    "max_resolution": "max_resolution",
    "avg_duration": "duration_sum / requests",
    "max_duration": "max_duration",
}


def clean_usage(generations: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Parse the raw usage log. Invalid timestamps become null and invalid numbers become 0."""
    zero = F.lit(0.0)
    return generations.select(
        *user_key(scope),
        "generation_id",
        parse_timestamp("created_at").alias("created_at"),
        "status",
        F.coalesce(parse_number("credit_cost"), zero).alias("credit_cost"),
        "generation_type",
        encode_ordinal(RESOLUTION_RANKS, "resolution", default=0).alias(
            "resolution_rank"
        ),
        F.coalesce(parse_number("duration"), zero).alias("duration"),
    )


def model_totals(usage: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Aggregate cleaned usage to one row of ``USAGE_TOTALS`` per user and generation model.

    Pre-aggregating by model allows counting distinct models without keeping a set per user, and
    reduces high-volume users to one row per model.
    """
    return (
        usage.filter("user_id IS NOT NULL")
        .groupBy(*user_key(scope), "generation_type")
        .agg(*USAGE_TOTALS.of_rows())
    )


def usage_block(
    totals: DataFrame, scope: Scope = COHORT_SCOPE, models: Models = None
) -> DataFrame:
    """Roll up ``model_totals`` to one row of usage features per user.

    Returns the ``USAGE_COLUMNS`` plus ``requests``, ``first_gen_at`` and ``used_models``. Spark
    prunes any columns that are not selected downstream.
    """
    model = F.col("generation_type")
    allowed_model = model if models is None else F.when(model.isin(*models), model)
    per_user = totals.groupBy(*user_join_key(scope)).agg(
        *USAGE_TOTALS.merged(),
        F.count(model).alias("unique_models"),
        F.sort_array(F.collect_list(allowed_model)).alias("used_models"),
    )
    return per_user.select(
        *user_key(scope),
        *named_columns(USAGE_COLUMNS),
        "requests",
        "first_gen_at",
        "used_models",
    )


def usage_features(
    generations: DataFrame, scope: Scope = COHORT_SCOPE, models: Models = None
) -> DataFrame:
    """Compute the ``usage_block`` features directly from the raw usage log."""
    return usage_block(
        model_totals(clean_usage(generations, scope), scope), scope, models
    )


def days_to_first_generation() -> Column:
    """Count the full 24-hour periods from ``subscribed_at`` to ``first_gen_at``.

    The result is clamped to ``[0, ONBOARDING_DAYS]``; a null timestamp yields ``ONBOARDING_DAYS``.
    """
    days = (
        f"(unix_micros(first_gen_at) - unix_micros(subscribed_at)) div {MICROS_PER_DAY}"
    )
    days_or_default = f"coalesce({days}, {ONBOARDING_DAYS})"
    return F.expr(f"int(least(greatest({days_or_default}, 0), {ONBOARDING_DAYS}))")


def compute_activation_lag(usage: DataFrame, start_times: DataFrame) -> DataFrame:
    """Compute the days to first request for each user with both usage and a subscription start."""
    first_requests = (
        usage.filter("user_id IS NOT NULL")
        .groupBy(*user_key())
        .agg(F.min("created_at").alias("first_gen_at"))
    )
    return start_times.join(first_requests, user_key()).select(
        *user_key(),
        "subscribed_at",
        "first_gen_at",
        days_to_first_generation().alias("days_to_first_gen"),
    )


def aggregate_early_usage(
    usage: DataFrame, start_times: DataFrame, days: int = ONBOARDING_DAYS
) -> DataFrame:
    """Compute usage features over the first ``days`` days of each subscription with a known start.

    Users with no requests in that window get zeros. ``outside_rows`` counts the requests that fall
    outside the window or have no valid timestamp.
    """
    start_times = start_times.filter("subscribed_at IS NOT NULL").select(
        *user_key(), "subscribed_at"
    )
    elapsed_micros = "unix_micros(created_at) - unix_micros(subscribed_at)"
    is_early = F.expr(
        f"coalesce({elapsed_micros} BETWEEN 0 AND {days * MICROS_PER_DAY - 1}, false)"
    )
    per_period = (
        salted_join(usage.filter("user_id IS NOT NULL"), start_times, user_key())
        .withColumn("early", is_early)
        .withColumn("generation_type", F.expr("if(early, generation_type, NULL)"))
        .transform(model_totals, (*COHORT_SCOPE, "early"))
        .transform(usage_block, (*COHORT_SCOPE, "early"))
    )
    early_agg_exprs = {
        name: f"max({name}) FILTER (WHERE early)" for name in USAGE_COLUMNS
    }
    per_user = per_period.groupBy(*user_key()).agg(
        *named_columns(early_agg_exprs),
        F.expr("max(requests) FILTER (WHERE NOT early) AS outside_rows"),
    )
    return (
        start_times.drop("subscribed_at").join(per_user, user_key(), "left").fillna(0)
    )


def compute_usage_trend(usage: DataFrame) -> DataFrame:
    """Count requests in each half of a user's active period and compute the late-to-early ratio.

    A ratio below 1 indicates declining usage. It is 1 if there are too few timestamped requests.
    """
    request_times = usage.filter("user_id IS NOT NULL").selectExpr(
        *user_key(), "unix_micros(created_at) AS micros"
    )
    midpoints = request_times.groupBy(*user_key()).agg(
        F.expr("min(micros) + max(micros) AS twice_midpoint")
    )
    count_exprs = {
        "early_count": "count_if(2 * micros < twice_midpoint)",
        "late_count": "count_if(2 * micros >= twice_midpoint)",
    }
    insufficient_data = (
        f"early_count = 0 OR early_count + late_count < {MIN_REQUESTS_FOR_TREND}"
    )
    return (
        salted_join(request_times, midpoints, user_key())
        .groupBy(*user_key())
        .agg(*named_columns(count_exprs))
        .withColumn(
            "time_trend",
            F.expr(f"if({insufficient_data}, 1D, late_count / early_count)"),
        )
    )


def aggregate_daily_traffic(usage: DataFrame) -> DataFrame:
    """Compute ``TRAFFIC_TOTALS`` per cohort, UTC day and model, excluding null timestamps."""
    return (
        usage.filter("created_at IS NOT NULL")
        .groupBy(
            "cohort",
            utc_day("created_at").alias("event_day"),
            F.expr("coalesce(generation_type, '') AS model"),
        )
        .agg(*TRAFFIC_TOTALS.of_rows())
    )


def active_users(
    usage: DataFrame, trailing_days: int = 14, precision: int = 14
) -> DataFrame:
    """Estimate daily and trailing-window distinct users per cohort and UTC day.

    The log is read once into one HyperLogLog sketch per day, and each sketch is merged into the
    following days' windows. ``precision`` 14 gives a standard error of about 0.8%.
    """
    daily_sketches = (
        usage.filter("user_id IS NOT NULL")
        .groupBy("cohort", utc_day("created_at").alias("day"))
        .agg(
            F.expr("count(created_at) AS requests"),
            F.expr(f"hll_sketch_agg(xxhash64(user_id), {precision}) AS sketch"),
        )
        .filter("requests > 0")
    )
    agg_exprs = {
        "requests": "max(requests) FILTER (WHERE age = 0)",
        "daily_users": "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0)",
        f"users_{trailing_days}d": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {trailing_days - 1}))")
        )
        .groupBy("cohort", F.expr("date_add(day, age) AS event_day"))
        .agg(*named_columns(agg_exprs))
        .filter("requests IS NOT NULL")
    )
