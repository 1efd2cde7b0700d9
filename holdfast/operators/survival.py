"""Weekly subscriber retention curves by sign-up week, based on generation activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parsing import MICROS_PER_DAY, utc_day
from holdfast.functions.totals import named_columns
from holdfast.operators.joins import salted_join
from holdfast.operators.population import observed_classes
from holdfast.schema import user_join_key
from holdfast.sources.scratch import materialize

_GROUP_COLUMNS = ("cohort", "signup_week", "churn_class")


def retention_curves(
    users: DataFrame, start_times: DataFrame, usage: DataFrame
) -> DataFrame:
    """Compute retention by cohort, sign-up week, churn class and ``week_no`` since each user subscribed.

    ``active_users`` counts users with a request in that week; ``retained_users`` counts those with
    one in that week or later. Returns a row for week 0 and for each week with a request. Excludes
    users without a valid start time, and requests that precede it or have no valid timestamp.
    """
    signup_week = F.trunc(utc_day("subscribed_at"), "week")
    subscribers = observed_classes(users, keep=["user_id"]).join(
        start_times.dropna(), user_join_key()
    )
    subscribers = materialize(
        subscribers.withColumn("signup_week", signup_week), "subscribers"
    )

    week_no = f"(unix_micros(created_at) - unix_micros(subscribed_at)) div {7 * MICROS_PER_DAY}"
    requests = salted_join(
        usage.select(*user_join_key(), "created_at"), subscribers, user_join_key()
    )
    activity = requests.filter("created_at >= subscribed_at")
    activity = activity.selectExpr(
        *_GROUP_COLUMNS, "user_id", f"int({week_no}) AS week_no"
    ).distinct()
    activity = materialize(activity, "active-weeks")
    last_activity = activity.groupBy(*_GROUP_COLUMNS, "user_id").agg(
        F.max("week_no").alias("week_no")
    )

    weekly_counts = (
        subscribers.selectExpr(*_GROUP_COLUMNS, "0 AS week_no", "'joined' AS event")
        .union(activity.selectExpr(*_GROUP_COLUMNS, "week_no", "'active'"))
        .union(last_activity.selectExpr(*_GROUP_COLUMNS, "week_no", "'last_seen'"))
        .groupBy(*_GROUP_COLUMNS, "week_no")
        .agg(
            *named_columns(
                {
                    event: f"count_if(event = '{event}')"
                    for event in ("joined", "active", "last_seen")
                }
            )
        )
    )
    # Each window partition holds only one row per week.
    partition_clause = f"PARTITION BY {', '.join(_GROUP_COLUMNS)}"
    return weekly_counts.selectExpr(
        *_GROUP_COLUMNS,
        "week_no",
        f"sum(joined) OVER ({partition_clause}) AS users",
        "active AS active_users",
        f"sum(last_seen) OVER ({partition_clause} ORDER BY week_no DESC) AS retained_users",
    ).withColumn("retention", F.expr("retained_users / users"))
