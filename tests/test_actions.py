"""Boundary-value tests for the retention rules."""

import pytest

from holdfast.operators import actions
from holdfast.schema import FEATURES
from holdfast.sources.defaults import MESSAGE_TEMPLATES
from holdfast.sources.small import create_small_table

COLUMNS = {
    **FEATURES,
    "churn_type": "string",
    "role": "string",
    "first_feature": "string",
    "used_models": "array<string>",
}
DEFAULT_ROW = {
    **dict.fromkeys(FEATURES, 0),
    "role": "",
    "first_feature": "",
    "used_models": [],
}
MODEL_PICKS = {
    "goal.film": ["a", "b", "c"],
    "role.editor": ["c", "d", "e"],
    "fallback": ["a", "f"],
}


@pytest.fixture
def users(spark):
    def make_users_df(*rows):
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())
        return create_small_table(
            spark, ([*map({**DEFAULT_ROW, **row}.get, COLUMNS)] for row in rows), schema
        )

    return make_users_df


def collect_column(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_discount_rounds_half_to_even_and_is_capped_at_forty(users):
    cases = {(1, 0, 0): 10, (2, 5, 25000): 23, (4, 12, 60000): 40}
    cases |= {(2, 0, 0): 14, (4, 0, 0): 24, (0, 0, 0): 6}
    users_df = users(*(dict(zip(actions.DISCOUNT_INPUTS, inputs)) for inputs in cases))
    assert collect_column(actions.with_discount(users_df, 10), "discount_pct") == list(
        cases.values()
    )


def test_uplift_bands_at_boundary_values(users):
    users_df = users(
        {"churn_type": "invol_churn", "has_prepaid": 1, "payment_fail_rate": 0.8},
        {"churn_type": "invol_churn", "has_prepaid": 1, "payment_fail_rate": 0.81},
        {"churn_type": "vol_churn"},
        {
            "churn_type": "vol_churn",
            "gen_count": 4,
            "unique_models": 1,
            "nsfw_rate": 0.5,
        },
        {
            "churn_type": "vol_churn",
            "gen_count": 4,
            "unique_models": 1,
            "nsfw_rate": 0.75,
        },
        {"churn_type": "not_churned", "has_prepaid": 1},
    )
    bands = collect_column(actions.with_uplift(users_df), "band")
    assert bands == ["high", "medium", "medium", "high", "low", "n/a"]


def test_user_without_payments_is_offered_alternative_payment_method(users):
    user_df = actions.with_discount(users({"plan_tier": 1}), purchase_ceiling=1)
    plan = collect_column(user_df, actions.recovery_plan(MESSAGE_TEMPLATES))
    steps = [
        MESSAGE_TEMPLATES[f"recovery.{step}"]
        for step in ("retry", "other_method", "discount")
    ]
    assert plan == [" ".join(steps).replace("{value}", "10")]


def test_recommendations_rank_by_goal_then_role_then_fallback_without_duplicates(users):
    users_df = users(
        {"first_feature": "film", "role": "editor", "used_models": ["a", "b"]},
        {"first_feature": "Film", "role": "editor"},
        {"used_models": ["a"]},
        {"used_models": ["a", "f"]},
    )
    actual = (
        actions.with_recommendations(users_df, MODEL_PICKS)
        .select("model_1", "model_2")
        .collect()
    )
    assert actual == [("c", "d"), ("c", "d"), ("f", None), (None, None)]


def test_reengagement_messages(users):
    all_models_used = {"used_models": ["a", "f"], "gen_count": 6}
    users_df = users(
        {**all_models_used, "nsfw_rate": 0.3, "completion_rate": 0.5},
        {**all_models_used, "completion_rate": 0.125},
        {"first_feature": "film", "used_models": ["b"], "nsfw_rate": 0.375},
        {"first_feature": "{models}", "used_models": ["f"]},
        {"used_models": ["f"]},
    )
    message = actions.reengagement_message(
        {**MESSAGE_TEMPLATES, "goal.film": "films", "model.a": "stills"}
    )
    assert collect_column(
        actions.with_recommendations(users_df, MODEL_PICKS), message
    ) == [
        MESSAGE_TEMPLATES["engage.generic"],
        "12% of requests completed; share example prompts.",
        "For films, suggest a (stills) / c (c). | "
        "The content filter held back 38% of requests; explain what is allowed.",
        "For {models}, suggest a (stills).",
        "Suggest a (stills).",
    ]
