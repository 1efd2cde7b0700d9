"""Tests for error-prone feature rules, using inputs small enough to verify by hand."""

import pytest

from holdfast.operators import features, links, payments, purchases, signup, usage
from holdfast.sources import roles
from holdfast.sources.settings import Tiers
from holdfast.sources.tables import SourceTables
from tests.support import collect_as_dict, make_source_table


def test_trend_splits_requests_into_halves_by_count(spark):
    rows = [{"user_id": str(count)} for count in (5, 6, 7, 9) for _ in range(count)]
    features_df = usage.usage_features(
        make_source_table(spark, roles.GENERATIONS, rows)
    )
    assert collect_as_dict(features_df, "user_id", "gen_trend") == {
        "5": 1,
        "6": 1,
        "7": 4 / 3,
        "9": 1.25,
    }


def test_usage_rates_and_zero_filled_means(spark):
    outcomes = [
        ("completed", "10"),
        ("completed", "x"),
        ("failed", None),
        ("nsfw", "30"),
    ]
    rows = [
        {"generation_id": "g", "status": status, "credit_cost": cost}
        for status, cost in outcomes
    ]
    user = usage.usage_features(
        make_source_table(spark, roles.GENERATIONS, rows)
    ).first()
    assert (user.completion_rate, user.fail_rate_gen, user.nsfw_rate) == (
        0.5,
        0.25,
        0.25,
    )
    assert (user.frustration_score, user.total_credits, user.avg_credit_cost) == (
        0.625,
        40,
        10,
    )


def test_requests_with_null_id_count_only_toward_outcomes(spark):
    generations_df = make_source_table(
        spark, roles.GENERATIONS, [{"status": "completed"}] * 2
    )
    user = usage.usage_features(generations_df).first()
    assert (user.gen_count, user.completion_rate, user.unique_models) == (0, 2.0, 0)


def test_mean_purchase_skips_missing_amounts(spark):
    rows = [
        {"purchase_amount_dollars": amount}
        for amount in (10.0, None, float("nan"), 30.0)
    ]
    rows.append({"user_id": "v"})
    features_df = purchases.purchase_features(
        make_source_table(spark, roles.PURCHASES, rows)
    )
    assert collect_as_dict(features_df, "user_id", "lifetime_spend") == {
        "u": 40,
        "v": 0,
    }
    assert collect_as_dict(features_df, "user_id", "avg_purchase") == {
        "u": 20,
        "v": None,
    }


def test_null_wallet_and_countries_set_wallet_and_mismatch_flags(spark):
    attempts_df = make_source_table(
        spark, roles.ATTEMPTS, [{"card_3d_secure_support": "recommended"}]
    )
    attempt = payments.flag_attempts(attempts_df, Tiers()).first()
    assert (attempt.uses_wallet, attempt.mismatch, attempt.secure_fail) == (1, 1, 0)


def test_countries_are_equally_weighted_and_unlinked_attempts_affect_only_country_rates(
    spark,
):
    outcomes = {"US": (0, 8), "DE": (1, 4), "BR": (1, 2)}
    rows = [
        {
            "user_id": None,
            "billing_address_country": country,
            "failure_code": failure_code,
        }
        for country, (n_failures, n_attempts) in outcomes.items()
        for failure_code in ["declined"] * n_failures
        + [None] * (n_attempts - n_failures)
    ]
    charges_df = payments.attempts_to_charges(
        make_source_table(spark, roles.ATTEMPTS, rows)
    )
    buyers_df = links.buyers_of(
        make_source_table(spark, roles.PURCHASES, [{"transaction_id": None}])
    )
    rates_df = payments.country_rates(charges_df, buyers_df)
    assert collect_as_dict(rates_df, "country", "high_risk") == {
        "US": False,
        "DE": False,
        "BR": True,
    }
    assert payments.assign_charges(charges_df, buyers_df).isEmpty()


def test_later_quiz_does_not_fill_nulls_in_first_quiz(spark):
    rows = [
        {"row_seq": 9, "frustration": "high-cost", "first_feature": "make-video"},
        {"row_seq": 2, "first_feature": "VIDEO"},
    ]
    user = signup.quiz_features(make_source_table(spark, roles.QUIZZES, rows)).first()
    assert (user.quiz_high_cost, user.wants_video, user.team_size_num) == (0, 0, 1)


def test_plan_names_are_configurable(spark):
    rows = [
        {"user_id": plan, "subscription_plan": plan} for plan in ("Studio Max", "pro")
    ]
    subscriptions_df = make_source_table(spark, roles.SUBSCRIPTIONS, rows)
    features_df = signup.subscription_features(
        subscriptions_df, Tiers(plans={"Studio Max": 4})
    )
    assert collect_as_dict(features_df, "user_id", "plan_tier") == {
        "Studio Max": 4,
        "pro": 1,
    }


@pytest.fixture(scope="module")
def lag_features(spark):
    first_use = {
        "across midnight": "2025-01-11 01:00:00",
        "47 hours": "2025-01-12 22:00:00",
        "before the start": "2025-01-01",
        "20 days": "2025-01-30 23:00:00",
        "bad start": "2025-01-12",
        "no subscription": "2025-01-12",
    }
    start_dates = dict.fromkeys([*first_use, "no usage"], "2025-01-10 23:00:00") | {
        "bad start": "?"
    }
    del start_dates["no subscription"]
    rows_by_role = {
        "users": [{"user_id": user} for user in (*first_use, *start_dates)],
        "gens": [{"user_id": user, "created_at": ts} for user, ts in first_use.items()],
        "props": [
            {"user_id": user, "subscription_start_date": ts}
            for user, ts in start_dates.items()
        ],
    }
    rows_by_role["props"] *= 2
    tables = SourceTables.by_role(
        lambda role: make_source_table(spark, role, rows_by_role.get(role.name, []))
    )
    return features.feature_table(tables, Tiers()).collect()


def test_activation_lag_in_feature_table(lag_features):
    assert {row.user_id: row.days_to_first_gen for row in lag_features} == {
        "across midnight": 0,
        "47 hours": 1,
        "before the start": 0,
        "20 days": 14,
        "bad start": 14,
        "no subscription": 0,
        "no usage": 0,
    }


def test_deduplicates_users_and_zero_fills_missing_sources(lag_features):
    assert len(lag_features) == 7
    assert {
        row.plan_tier for row in lag_features if row.user_id == "no subscription"
    } == {0}
    assert all(
        row.team_size_num == row.avg_purchase == row.txn_count == 0
        for row in lag_features
    )
