"""Per-user purchase features: purchase counts, types and spend."""

from pyspark.sql import DataFrame

from holdfast.functions.totals import AggregateSpec
from holdfast.schema import COHORT_SCOPE, Scope, user_join_key, user_key

_AMOUNT = "nanvl(purchase_amount_dollars, NULL)"

PURCHASE_TOTALS = AggregateSpec(
    counts={
        "total_purchases": "transaction_id IS NOT NULL",
        "priced_purchases": f"{_AMOUNT} IS NOT NULL",
        "sub_creates": "purchase_type = 'Subscription Create'",
        "sub_updates": "purchase_type = 'Subscription Update'",
        "credit_packs": "purchase_type = 'Credits package'",
    },
    sums={"spend": _AMOUNT},
)


def purchase_totals(purchases: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Aggregate ``PURCHASE_TOTALS`` per user. Input rows are not deduplicated."""
    return (
        purchases.filter("user_id IS NOT NULL")
        .groupBy(*user_join_key(scope))
        .agg(*PURCHASE_TOTALS.of_rows())
    )


def purchase_features_from_totals(
    totals: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Build the six purchase features from ``purchase_totals``.

    ``avg_purchase`` is null if none of the user's purchases has an amount.
    """
    return totals.selectExpr(
        *user_key(scope),
        "total_purchases",
        "coalesce(spend, 0D) AS lifetime_spend",
        "try_divide(spend, priced_purchases) AS avg_purchase",
        "sub_creates",
        "sub_updates",
        "credit_packs",
    )


def purchase_features(purchases: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Compute purchase features from raw purchases via ``purchase_features_from_totals``."""
    return purchase_features_from_totals(purchase_totals(purchases, scope), scope)
