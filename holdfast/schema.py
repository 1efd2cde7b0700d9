"""Names shared across the library: cohorts, class labels, model stages and the 54 features."""

TRAIN = "train"
TEST = "test"
COHORTS = (TRAIN, TEST)

NOT_CHURNED = "not_churned"
VOLUNTARY = "vol_churn"
INVOLUNTARY = "invol_churn"
CHURN_TYPES = (NOT_CHURNED, VOLUNTARY, INVOLUNTARY)

CHURN_STAGE = "churn"
TYPE_STAGE = "type"
STAGES = (CHURN_STAGE, TYPE_STAGE)

# A scope lists the columns that namespace user ids, transaction ids and country statistics.
# Rows in different scopes never affect each other.
Scope = tuple[str, ...]
COHORT_SCOPE: Scope = ("cohort",)
DELIVERY_SCOPE: Scope = ("folder", "cohort")

PAYMENT_FEATURES = {
    "payment_fail_rate": "double",
    "fail_count": "bigint",
    "txn_count": "bigint",
    "card_country_mismatch": "int",
    "has_prepaid": "int",
    "has_debit": "int",
    "high_risk_country": "int",
    "bank_country_tier": "int",
    "billing_country_tier": "int",
    "total_spend_txn": "double",
    "avg_spend_txn": "double",
    "cvc_pass_rate": "double",
    "cvc_missing_rate": "double",
    "has_secure_fail": "int",
    "is_business": "int",
    "is_virtual": "int",
    "uses_wallet": "int",
}
PURCHASE_FEATURES = {
    "total_purchases": "bigint",
    "lifetime_spend": "double",
    "avg_purchase": "double",
    "sub_creates": "bigint",
    "sub_updates": "bigint",
    "credit_packs": "bigint",
}
SUBSCRIPTION_FEATURES = {"plan_tier": "int", "user_country_tier": "int"}
USAGE_FEATURES = {
    "gen_count": "bigint",
    "completion_rate": "double",
    "nsfw_rate": "double",
    "fail_rate_gen": "double",
    "avg_credit_cost": "double",
    "total_credits": "double",
    "unique_models": "bigint",
    "gen_trend": "double",
    "frustration_score": "double",
    "avg_resolution": "double",
    "max_resolution": "int",
    "avg_duration": "double",
    "max_duration": "double",
}
QUIZ_FEATURES = {
    "quiz_high_cost": "int",
    "quiz_hard_prompt": "int",
    "quiz_inconsistent": "int",
    "quiz_limited": "int",
    "is_beginner": "int",
    "is_expert": "int",
    "is_invited": "int",
    "is_personal": "int",
    "usage_limited": "int",
    "wants_video": "int",
    "is_filmmaker_role": "int",
    "from_youtube": "int",
    "from_twitter": "int",
    "from_instagram": "int",
    "team_size_num": "int",
}

# Every feature with its SQL type, in the column order of the feature table.
FEATURES = {
    **PAYMENT_FEATURES,
    **PURCHASE_FEATURES,
    **SUBSCRIPTION_FEATURES,
    **USAGE_FEATURES,
    "days_to_first_gen": "int",
    **QUIZ_FEATURES,
}


def user_key(scope: Scope = COHORT_SCOPE) -> list[str]:
    """Return the composite key for a user. User ids are only unique within a scope."""
    return [*scope, "user_id"]


def user_join_key(scope: Scope = COHORT_SCOPE) -> list[str]:
    """Return the ``user_key`` columns, ordered for efficient grouping and joining.

    Spark resolves most sort comparisons on a prefix of the first key, so the high-cardinality id
    goes before the cohort, which half of the rows share.
    """
    return ["user_id", *scope]
