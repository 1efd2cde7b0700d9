"""Per-user payment features and per-country failure rates, derived from payment attempts.

Before the join to buyers, attempts are pre-aggregated into *charges*: mergeable partial aggregates
keyed by user or orphan transaction, and billing country. A transaction with a million retries
therefore enters the join as one row per country, avoiding an attempts-by-buyers row explosion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.lookups import encode_ordinal
from holdfast.functions.totals import AggregateSpec, flag_columns, named_columns
from holdfast.operators import links
from holdfast.operators.joins import lookup_join
from holdfast.schema import (
    COHORT_SCOPE,
    PAYMENT_FEATURES,
    TEST,
    TRAIN,
    Scope,
    user_join_key,
    user_key,
)
from holdfast.sources.settings import Tiers

# Treat failure rates closer than this as equal, so rounding cannot flag a country as high-risk.
RATE_TOLERANCE = 1e-12

# SQL predicate for each attempt flag. A null wallet or country sets the corresponding flag.
ATTEMPT_FLAGS = {
    "failed": "failure_code IS NOT NULL",
    "cvc_pass": "cvc_check = 'pass'",
    "cvc_missing": "cvc_check IN ('not_provided', 'unavailable')",
    "secure_fail": (
        "card_3d_secure_support = 'recommended' AND lower(is_3d_secure_authenticated) = 'false'"
    ),
    "uses_wallet": "digital_wallet IS DISTINCT FROM 'none'",
    "mismatch": "(billing_address_country = card_country) IS NOT TRUE",
    "debit": "card_funding = 'debit'",
    "business": "lower(is_business) = 'true'",
    "virtual": "lower(is_virtual) = 'true'",
    "prepaid": "lower(is_prepaid) = 'true'",
}

_AMOUNT = "nanvl(amount_in_usd, NULL)"

CHARGE_TOTALS = AggregateSpec(
    counts={
        "attempts": "true",
        "txn_count": "transaction_id IS NOT NULL",
        "fail_count": "failed = 1",
        "cvc_passes": "cvc_pass = 1",
        "cvc_omissions": "cvc_missing = 1",
        "priced_attempts": f"{_AMOUNT} IS NOT NULL",
    },
    sums={"spend": _AMOUNT},
    maxima={
        "bank_country_tier": "bank_country_tier",
        "billing_country_tier": "billing_country_tier",
        "card_country_mismatch": "mismatch",
        "has_prepaid": "prepaid",
        "has_debit": "debit",
        "has_secure_fail": "secure_fail",
        "is_business": "business",
        "is_virtual": "virtual",
        "uses_wallet": "uses_wallet",
    },
)

COUNTRY_TOTALS = AggregateSpec(
    sums={
        "attempts": "attempts * greatest(buyers, 1)",
        "failures": "fail_count * greatest(buyers, 1)",
    }
)

# Derived payment features. The other CHARGE_TOTALS features are selected unchanged.
_FEATURE_EXPRESSIONS = {
    "payment_fail_rate": "fail_count / greatest(txn_count, 1)",
    "total_spend_txn": "coalesce(spend, 0D)",
    "avg_spend_txn": "try_divide(spend, priced_attempts)",
    "cvc_pass_rate": "cvc_passes / attempts",
    "cvc_missing_rate": "cvc_omissions / attempts",
}


def flag_attempts(attempts: DataFrame, tiers: Tiers) -> DataFrame:
    """Add the bank and billing country tiers and the ``ATTEMPT_FLAGS`` to every attempt."""
    return attempts.select(
        "*",
        encode_ordinal(tiers.countries, "bank_country", default=0).alias(
            "bank_country_tier"
        ),
        encode_ordinal(tiers.countries, "billing_address_country", default=0).alias(
            "billing_country_tier"
        ),
        *flag_columns(ATTEMPT_FLAGS),
    )


def attempts_to_charges(
    attempts: DataFrame, tiers: Tiers | None = None, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Convert each attempt to a charge row. Omit ``tiers`` if the tier columns are unused."""
    return flag_attempts(attempts, tiers or Tiers()).select(
        *user_key(scope),
        links.orphan_transaction_id(),
        F.expr("billing_address_country AS country"),
        *CHARGE_TOTALS.of_each_row(),
    )


def merge_charges(charges: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Aggregate charges by user or orphan transaction, and billing country."""
    return charges.groupBy(*user_key(scope), "transaction_id", "country").agg(
        *CHARGE_TOTALS.merged()
    )


def assign_charges(
    charges: DataFrame, buyers: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Assign charges to users, dropping unmatched ones. Shared transactions go to every buyer."""
    linked_charges = (
        merge_charges(charges.filter(links.LINKABLE), scope)
        .drop("user_id")
        .join(buyers.hint("merge"), links.transaction_key(scope))
    )
    return charges.filter("user_id IS NOT NULL").unionByName(linked_charges)


def country_totals(
    charges: DataFrame, shared_txns: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Count attempts and failures per billing country, given the ``shared_transactions`` output.

    An attempt counts once per linked user, or once if it is unlinked.
    """
    transaction_totals = (
        charges.filter("country IS NOT NULL")
        .groupBy(*links.transaction_key(scope), "country")
        .agg(
            *named_columns(
                {"attempts": "sum(attempts)", "fail_count": "sum(fail_count)"}
            )
        )
    )
    return (
        transaction_totals.join(
            shared_txns.hint("merge"), links.transaction_key(scope), "left"
        )
        .groupBy(*scope, "country")
        .agg(*COUNTRY_TOTALS.of_rows())
    )


def with_country_failure_rates(
    totals: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Add failure rates to ``country_totals`` and flag countries above their scope's mean rate.

    The mean is not weighted by volume. Each window partition has only one row per
    country.
    """
    mean_rate = f"avg(failures / attempts) OVER (PARTITION BY {', '.join(scope)})"
    rates = totals.selectExpr(
        "*", "failures / attempts AS fail_rate", f"{mean_rate} AS mean_rate"
    )
    return rates.selectExpr(
        "*", f"fail_rate - mean_rate >= {RATE_TOLERANCE} AS high_risk"
    )


def country_rates(
    charges: DataFrame, buyers: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Compute the failure rate and high-risk flag for each billing country within its scope."""
    shared_txns = links.shared_transactions(buyers, scope)
    return with_country_failure_rates(
        country_totals(charges, shared_txns, scope), scope
    )


def _with_country_risk(
    user_charges: DataFrame, rates: DataFrame, scope: Scope
) -> DataFrame:
    """Add ``risky_rate``: the billing country's failure rate if it is high-risk, otherwise null."""
    high_risk_rates = rates.filter("high_risk").selectExpr(
        *scope, "country", "fail_rate AS risky_rate"
    )
    return lookup_join(user_charges, high_risk_rates, [*scope, "country"], "left")


def build_payment_features(
    user_charges: DataFrame, rates: DataFrame, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Build the 17 payment features per user from ``assign_charges`` and ``country_rates``."""
    high_risk = F.expr("max(if(risky_rate IS NULL, 0, 1)) AS high_risk_country")
    feature_exprs = (
        f"{_FEATURE_EXPRESSIONS.get(name, name)} AS {name}" for name in PAYMENT_FEATURES
    )
    return (
        _with_country_risk(user_charges, rates, scope)
        .groupBy(*user_join_key(scope))
        .agg(*CHARGE_TOTALS.merged(), high_risk)
        .selectExpr(*user_key(scope), *feature_exprs)
    )


def payment_features(
    attempts: DataFrame, purchases: DataFrame, tiers: Tiers, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Compute payment features from raw attempts and purchases via ``build_payment_features``."""
    charges = attempts_to_charges(attempts, tiers, scope)
    buyers = links.buyers_of(purchases, scope)
    rates = country_rates(charges, buyers, scope)
    return build_payment_features(assign_charges(charges, buyers, scope), rates, scope)


def failing_high_risk_users(user_charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Return users with a failed payment and a high-risk billing country.

    Each row includes the user's billing country with the highest failure rate.
    """
    user_aggs = {
        "txn_count": "sum(txn_count)",
        "fail_count": "sum(fail_count)",
        "riskiest": "min(struct(-risky_rate, country)) FILTER (WHERE risky_rate IS NOT NULL)",
        "country_fail_rate": "max(risky_rate)",
    }
    return (
        _with_country_risk(user_charges, rates, COHORT_SCOPE)
        .groupBy(*user_key())
        .agg(*named_columns(user_aggs))
        .filter("fail_count > 0 AND country_fail_rate IS NOT NULL")
        .selectExpr(
            *user_key(),
            "txn_count",
            "fail_count",
            f"{_FEATURE_EXPRESSIONS['payment_fail_rate']} AS payment_fail_rate",
            "riskiest.country AS riskiest_country",
            "country_fail_rate",
        )
    )


def compare_country_risk_flags(user_charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each test user's country-risk flag under the test and train cohorts' failure rates.

    The model is trained on the train flag but scores with the test flag, so a mismatch indicates
    training-serving skew for that user.
    """
    country_aggs = {
        "own_flag": f"max(if(cohort = '{TEST}' AND high_risk, 1, 0))",
        "train_flag": f"max(if(cohort = '{TRAIN}' AND high_risk, 1, 0))",
        "unseen_country": f"every(cohort != '{TRAIN}')",
    }
    user_aggs = {
        "own_flag": "coalesce(max(own_flag), 0)",
        "train_flag": "coalesce(max(train_flag), 0)",
        "unseen_country": "coalesce(max(unseen_country), false)",
    }
    country_flags = rates.groupBy("country").agg(*named_columns(country_aggs))
    return (
        user_charges.filter(f"cohort = '{TEST}'")
        .transform(lookup_join, country_flags, ["country"], "left")
        .groupBy("user_id")
        .agg(*named_columns(user_aggs))
        .selectExpr("*", "own_flag != train_flag AS differs")
    )
