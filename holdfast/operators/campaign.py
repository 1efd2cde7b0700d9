"""Retention campaign planning: outreach priority, cost and expected impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import AggregateSpec, named_columns
from holdfast.operators import actions
from holdfast.operators.ranks import running_totals
from holdfast.schema import INVOLUNTARY, NOT_CHURNED, VOLUNTARY
from holdfast.sources.small import create_small_table

_DEMAND_TOTALS = AggregateSpec(
    counts={
        "first_picks": f"slot = 0 AND churn_type = '{VOLUNTARY}'",
        "second_picks": f"slot = 1 AND churn_type = '{VOLUNTARY}'",
        "current_users": "slot > 1",
    }
)


def outreach_queue(classified: DataFrame) -> DataFrame:
    """Rank at-risk users by uplift band, then risk, with a running total of expected churners."""
    at_risk_users = actions.with_uplift(
        classified.filter(f"churn_type != '{NOT_CHURNED}'")
    )
    band_priority = F.expr("array_position(array('high', 'medium', 'low'), band)")
    return running_totals(
        at_risk_users.select("user_id", "churn_type", "band", "churn_prob"),
        groups=[],
        order=[band_priority, F.desc("churn_prob"), F.asc("user_id")],
        amounts={"users": "1", "risk": "churn_prob"},
    ).selectExpr(
        "user_id",
        "users_so_far AS queue_no",
        "churn_type",
        "band",
        "churn_prob",
        "risk_so_far AS expected_churners",
    )


def campaign_summary(classified: DataFrame, purchase_ceiling: int) -> DataFrame:
    """Aggregate users, expected churners, spend at risk and discount by churn type and band."""
    metrics = {
        "expected_churners": "sum(churn_prob)",
        "lifetime_spend": "sum(lifetime_spend)",
        "spend_at_risk": "sum(churn_prob * lifetime_spend)",
        "avg_discount_pct": f"avg(discount_pct) FILTER (WHERE churn_type = '{INVOLUNTARY}')",
    }
    return (
        classified.transform(actions.with_uplift)
        .transform(actions.with_discount, purchase_ceiling)
        .groupBy("churn_type", "band")
        .agg(F.expr("count(*) AS users"), *named_columns(metrics))
        .selectExpr(
            "churn_type",
            "band",
            "users",
            "users / sum(users) OVER () AS share",
            *metrics,
        )
    )


def reason_frequency(users_with_reasons: DataFrame) -> DataFrame:
    """Count how often each feature appears as a reason for each predicted churn type."""
    # The outer explode keeps users without reasons, as a group with a null feature. Every user thus
    # counts exactly once in first_reason_users, which sums to the churn type's user count.
    metrics = {
        "users": "count(*)",
        "first_reason_users": "count_if(coalesce(place, 0) = 0)",
        "avg_contribution": "avg(it.contribution)",
    }
    return (
        users_with_reasons.selectExpr(
            "churn_type", "posexplode_outer(reasons) AS (place, it)"
        )
        .groupBy("churn_type", F.expr("it.feature AS feature"))
        .agg(*named_columns(metrics))
        .selectExpr(
            "churn_type",
            "feature",
            "users",
            "first_reason_users",
            "users / sum(first_reason_users) OVER (PARTITION BY churn_type) AS share",
            "avg_contribution",
        )
        .filter("feature IS NOT NULL")
    )


def recommendation_demand(
    recommendations: DataFrame, model_ids: Sequence[str]
) -> DataFrame:
    """Count recommendations to voluntary churners and current users for each of ``model_ids``."""
    explode_expr = (
        "posexplode(concat(array(model_1, model_2), used_models)) AS (slot, model_id)"
    )
    exploded_df = recommendations.selectExpr("churn_type", explode_expr)
    model_counts = exploded_df.groupBy("model_id").agg(*_DEMAND_TOTALS.of_rows())
    growth_expr = (
        "try_divide(first_picks + second_picks, current_users) AS audience_growth"
    )
    return (
        create_small_table(
            recommendations.sparkSession, zip(model_ids), "model_id string"
        )
        .join(model_counts, "model_id", "left")
        .fillna(0)
        .selectExpr("*", growth_expr)
    )
