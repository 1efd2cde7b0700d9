"""Retention actions for at-risk users: discounts, messages and estimated uplift.

Every rule is a column expression over the user's zero-filled features and profile.
"""

from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.lookups import typed_literal, lookup
from holdfast.functions.text import render_template, percent
from holdfast.schema import INVOLUNTARY, VOLUNTARY

T = TypeVar("T")

# Loyalty is a weighted sum of plan tier, purchases and credits spent, each scaled and capped at 1.
# The discount rises linearly from 10% at loyalty 0 to 40% at loyalty 1.
_LOYALTY = (
    "(least(plan_tier, 4) - 1) / 3 * 0.45D"
    " + least(total_purchases / {purchase_ceiling}, 1D) * 0.35D"
    " + least(total_credits / 50000, 1D) * 0.20D"
)
_DISCOUNT = "try_cast(rint(10 + loyalty * 30) AS int)"

# Payment recovery steps in order, mapping each template key to its SQL condition.
RECOVERY_STEPS = {
    "recovery.retry": "true",
    "recovery.update_card": "card_country_mismatch = 1",
    "recovery.switch_card": "has_prepaid = 1",
    "recovery.other_method": "bank_country_tier < 1",
    "recovery.finish_3ds": "has_secure_fail = 1",
    "recovery.discount": "true",
}

# Number of payment failure risk factors for an involuntary churner.
_RISK_FACTORS = (
    "card_country_mismatch + has_prepaid + high_risk_country + has_secure_fail"
    " + if(payment_fail_rate > 0.8D, 1, 0)"
)

# Uplift rules as (case, band, condition); the first match wins.
UPLIFT_CASES = (
    ("invol_high", "high", "risk_factors <= 1"),
    ("invol_medium", "medium", "risk_factors = 2"),
    ("invol_low", "low", "risk_factors > 2"),
    ("vol_blocked", "low", f"churn_type = '{VOLUNTARY}' AND nsfw_rate > 0.5D"),
    ("vol_idle", "medium", f"churn_type = '{VOLUNTARY}' AND gen_count = 0"),
    ("vol_narrow", "high", f"churn_type = '{VOLUNTARY}' AND unique_models <= 1"),
    ("vol_other", "medium", f"churn_type = '{VOLUNTARY}'"),
    ("none", "n/a", "true"),
)

DISCOUNT_INPUTS = ("plan_tier", "total_purchases", "total_credits")
UPLIFT_INPUTS = (
    "card_country_mismatch",
    "has_prepaid",
    "high_risk_country",
    "has_secure_fail",
    "payment_fail_rate",
    "nsfw_rate",
    "gen_count",
    "unique_models",
)


def _settings_with_prefix(prefix: str, settings: Mapping[str, T]) -> dict[str, T]:
    """Return the settings whose keys start with ``prefix``, with the prefix stripped."""
    return {
        key[len(prefix) :]: value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


def with_discount(users: DataFrame, purchase_ceiling: int) -> DataFrame:
    """Add ``loyalty`` and the one-time ``discount_pct`` derived from it.

    Purchases are normalised by ``purchase_ceiling``, the maximum count among train users. A user
    without a subscription row has plan tier 0, so their discount can fall below 10%.
    """
    loyalty = _LOYALTY.format(purchase_ceiling=int(purchase_ceiling))
    return users.selectExpr("*", f"{loyalty} AS loyalty").selectExpr(
        "*", f"{_DISCOUNT} AS discount_pct"
    )


def recovery_step_count() -> Column:
    """Return the number of steps in a user's payment recovery plan."""
    return F.expr(
        " + ".join(f"if({condition}, 1, 0)" for condition in RECOVERY_STEPS.values())
    )


def recovery_plan(templates: Mapping[str, str]) -> Column:
    """Render a user's payment recovery plan. Requires the ``discount_pct`` column."""
    discount = F.expr("string(discount_pct)")
    steps = (
        F.when(F.expr(condition), render_template(templates[key], value=discount))
        for key, condition in RECOVERY_STEPS.items()
    )
    return F.concat_ws(" ", *steps)


def with_uplift(classified: DataFrame) -> DataFrame:
    """Add ``risk_factors``, the ``uplift_case`` and its ``band``.

    The band is a heuristic for how likely an intervention is to help, not a measured effect.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{case}'" for case, _, condition in UPLIFT_CASES
    )
    band_by_case = {case: band for case, band, _ in UPLIFT_CASES}
    risk_factors = f"if(churn_type = '{INVOLUNTARY}', {_RISK_FACTORS}, NULL)"
    return (
        classified.selectExpr("*", f"{risk_factors} AS risk_factors")
        .selectExpr("*", f"CASE {when_clauses} END AS uplift_case")
        .withColumn("band", lookup(band_by_case, "uplift_case", "string"))
    )


def uplift_text(templates: Mapping[str, str]) -> Column:
    """Look up the message for a user's ``uplift_case``."""
    text_by_case = {case: templates[f"uplift.{case}"] for case, _, _ in UPLIFT_CASES}
    return lookup(text_by_case, "uplift_case", "string")


def with_recommendations(
    profiles: DataFrame, recommendations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``model_1`` and ``model_2``: untried models chosen by goal, then role, then fallback."""
    return with_untried_models(
        profiles,
        lookup(
            _settings_with_prefix("goal.", recommendations),
            "first_feature",
            "array<string>",
        ),
        lookup(
            _settings_with_prefix("role.", recommendations), "role", "array<string>"
        ),
        typed_literal(list(recommendations.get("fallback", ())), "array<string>"),
    )


def with_untried_models(profiles: DataFrame, *model_arrays: Column) -> DataFrame:
    """Add the first two models in ``model_arrays`` that a user has not used. Arrays may be null."""
    empty_array = typed_literal([], "array<string>")
    candidates = F.concat(*(F.coalesce(models, empty_array) for models in model_arrays))
    return (
        profiles.withColumn("_untried", F.array_except(candidates, "used_models"))
        .selectExpr("*", "get(_untried, 0) AS model_1", "get(_untried, 1) AS model_2")
        .drop("_untried")
    )


def reengagement_message(templates: Mapping[str, str]) -> Column:
    """Render a user's model recommendations, followed by help with blocked or failed requests."""
    descriptions = _settings_with_prefix("model.", templates)

    def format_model(model_col: str) -> Column:
        description = F.coalesce(lookup(descriptions, model_col, "string"), model_col)
        return render_template(
            "{model} ({description})", model=F.col(model_col), description=description
        )

    template_args = {
        "models": F.concat_ws(" / ", format_model("model_1"), format_model("model_2")),
        "goal": F.coalesce(
            lookup(
                _settings_with_prefix("goal.", templates), "first_feature", "string"
            ),
            "first_feature",
        ),
    }
    suggestion = (
        F.when(F.expr("model_1 IS NULL"), None)
        .when(
            F.expr("first_feature = ''"),
            render_template(templates["engage.explore"], **template_args),
        )
        .otherwise(render_template(templates["engage.goal"], **template_args))
    )
    help_text = F.when(
        F.expr("nsfw_rate > 0.3D"),
        render_template(templates["engage.blocked"], value=percent(F.col("nsfw_rate"))),
    ).when(
        F.expr("completion_rate < 0.5D AND gen_count > 5"),
        render_template(
            templates["engage.prompts"], value=percent(F.col("completion_rate"))
        ),
    )
    message = F.concat_ws(" | ", suggestion, help_text)
    return F.coalesce(F.nullif(message, F.lit("")), F.lit(templates["engage.generic"]))
