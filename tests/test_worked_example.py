"""Query tests with hand-computed results on synthetic data for five train and four test users.

Each stored tree has one split. The churn margin is 1 for users with a failed payment and -1
otherwise, plus 0.5 for at most one request or minus 0.5 for more. The type model predicts
involuntary churn for users with a failed payment. The resulting margins are a -1.5, b -0.5, c 1.5,
d -0.5 (e is unlabelled) for the train users, and w -1.5, x -0.5, y 1.5, z -0.5 for the test users.
The churn threshold corresponds to a margin just below -0.5.
"""

import math
from datetime import date, datetime, timezone

import pytest

from holdfast.functions.trees import LEAF, Ensemble, Node
from holdfast.plans.offers import OfferLedger
from holdfast.plans.scoring import build_calibrated_model
from holdfast.queries import get_all_queries
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import FEATURES
from holdfast.sources.models import write_trees
from holdfast.sources.settings import Settings
from tests import made_up

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
STAYS = "not_churned"
LEAVES = "vol_churn"
FAILS = "invol_churn"
LOW, MIDDLE, HIGH = (1 / (1 + math.exp(-margin)) for margin in (-1.5, -0.5, 1.5))
TWO_FEATURE_FILTER = "feature IN ('fail_count', 'gen_count')"


def table(columns, *rows):
    """Build records in file order. User IDs from "w" on are test users; month defaults to 1."""
    records = []
    for row_seq, values in enumerate(rows):
        row = dict(zip(columns.split(), values))
        cohort = "test" if (row["user_id"] or "z") >= "w" else "train"
        loaded_at = datetime(2025, row.pop("month", 1), 1, tzinfo=timezone.utc)
        records.append(
            {"cohort": cohort, "row_seq": row_seq, "loaded_at": loaded_at, **row}
        )
    return records


TABLES = {
    "user_roster": table(
        "user_id churn_status",
        *zip(
            "abcdeawxyz", [STAYS, LEAVES, FAILS, STAYS, "Vol_churn", FAILS, *[None] * 4]
        ),
    ),
    "subscriptions": table(
        "user_id subscription_start_date subscription_plan",
        ("a", "2025-01-06", "pro"),
        ("b", "2025-01-12T23:00:00Z", "basic"),
        ("c", "unknown", "pro"),
        ("y", "2025-01-13T01:00:00+02:00", "ultimate"),
        ("z", "2025-02-01", "basic"),
    ),
    "generations": table(
        "user_id generation_id created_at generation_type status credit_cost month",
        ("a", "1", "2025-01-05", "image_a", "completed", "10"),
        *[("a", "2", "2025-01-06", "image_a", "completed", "10")] * 2,
        ("a", "3", "2025-01-07", "video_a", "failed", "free"),
        ("a", "4", "2025-01-19 23:59:59", "image_a", "nsfw", "20"),
        ("a", "5", "2025-01-20", "image_a", "completed", "0"),
        ("b", "6", "2025-01-20", "video_a", "completed", "5"),
        ("w", "7", None, "video_a", "completed", None),
        ("w", "8", None, "image_b", "completed", None, 2),
        ("x", "9", None, "image_b", "completed", None),
        ("zz", "10", None, None, "queued", None, 3),
    ),
    "purchases": table(
        "user_id transaction_id purchase_amount_dollars month",
        ("a", "t1", 10.0),
        ("a", "t2", 30.0),
        ("w", "t5", 8.0),
        ("x", "t5", 4.0),
        ("y", "t6", 100.0, 2),
    ),
    "payment_attempts": table(
        "user_id transaction_id amount_in_usd failure_code billing_address_country card_country",
        ("a", "t1", 10.0, None, "US", "US"),
        ("c", "t3", 20.0, "declined", "BR", "US"),
        ("c", "t3", None, None, "US", "US"),
        (None, "t5", 8.0, None, "BR", "BR"),
        (None, "t6", 100.0, "declined", "NG", "NG"),
        (None, "t7", 7.0, "declined", "NG", "NG"),
    ),
    "quiz_answers": table(
        "user_id role first_feature",
        ("x", "\tÉditeur ", "Ads"),
        ("x", "other", "other"),
        ("a", "éditeur", ""),
    ),
}

# Query name -> (filter condition, columns to select, expected rows in sorted order).
EXPECTED_RESULTS = {
    "early_usage_features": (
        "true",
        "user_id gen_count completion_rate frustration_score total_credits outside_rows",
        [
            ("a", 4, 0.5, 2.5 / 4, 40, 2),
            ("b", 1, 1, 0, 5, 0),
            *((user_id, *[0] * 5) for user_id in "yz"),
        ],
    ),
    "usage_trend_by_time": (
        "user_id IN ('a', 'b', 'w')",
        "user_id early_count late_count time_trend",
        [("a", 4, 2, 0.5), ("b", 0, 1, 1), ("w", 0, 0, 1)],
    ),
    "model_friction": (
        "true",
        "generation_type requests failed_share nsfw_share labelled_users vol_churn_rate",
        [
            ("image_a", 5, 0, 0.2, 1, 0),
            ("image_b", 2, 0, 0, 0, None),
            ("video_a", 3, 1 / 3, 0, 2, 0.5),
        ],
    ),
    "signup_retention_curves": (
        "signup_week = '2025-01-06'",
        "churn_class week_no users active_users retained_users retention",
        [
            *((STAYS, week, 1, 1, 1, 1) for week in range(3)),
            ("unlabelled", 0, 1, 0, 0, 0),
            (LEAVES, 0, 1, 0, 1, 1),
            (LEAVES, 1, 1, 1, 1, 1),
        ],
    ),
    "payment_features": (
        "user_id != 'w'",
        "user_id txn_count payment_fail_rate avg_spend_txn card_country_mismatch high_risk_country",
        [
            ("a", 1, 0, 10, 0, 0),
            ("c", 2, 0.5, 20, 1, 1),
            ("x", 1, 0, 8, 0, 0),
            ("y", 1, 1, 100, 0, 1),
        ],
    ),
    "unlinked_payments": (
        "cohort = 'test'",
        "outcome attempts own_user linked unlinked ambiguous unlinked_share unlinked_usd",
        [("failed", 2, 0, 1, 1, 0, 0.5, 7), ("paid", 1, 0, 1, 0, 1, 0, 0)],
    ),
    "failing_high_risk_users": (
        "true",
        "user_id txn_count fail_count riskiest_country country_fail_rate",
        [("c", 2, 1, "BR", 1), ("y", 1, 1, "NG", 1)],
    ),
    "country_risk_from_train": (
        "true",
        "user_id own_flag train_flag unseen_country differs",
        [("w", 0, 1, False, True), ("x", 0, 1, False, True), ("y", 1, 0, True, True)],
    ),
    "scoring_population": (
        "user_id >= 'y'",
        "user_id listed inferred scored",
        [("y", True, True, True), ("z", True, True, True), ("zz", False, True, False)],
    ),
    "feature_vectors": (
        "user_id IN ('a', 'c', 'y')",
        f"user_id churned size(features) features[0] features[{list(FEATURES).index('gen_count')}]",
        [("a", 0, 54, 0, 6), ("c", 1, 54, 0.5, 0), ("y", None, 54, 1, 0)],
    ),
    "churn_labels": (
        "true",
        "user_id churned is_invol",
        [("a", 0, 0), ("b", 1, 0), ("c", 1, 1), ("d", 0, 0), ("e", None, None)],
    ),
    "training_constants": ("true", "*", [(5, 4, 2, 1, 0.5, 2)]),
    "input_quality_report": (
        "cohort = 'train' AND table_name NOT IN ('purchases', 'quiz_answers')",
        "table_name row_count repeated_rows users bad_value_rows",
        [
            ("generations", 7, 1, 2, 1),
            ("payment_attempts", 3, 0, 2, 1),
            ("subscriptions", 3, 0, 3, 1),
            ("user_roster", 6, 0, 5, 1),
        ],
    ),
    "cohort_sizes": (
        "true",
        "*",
        [("test", 4, 2, 2, 1, 1, 3, 0, 0), ("train", 5, 3, 2, 4, 3, 4, 2, 1)],
    ),
    "cohort_feature_drift": (
        TWO_FEATURE_FILTER,
        "*",
        [
            ("fail_count", 0.2, 0.25, 0.8, 0.75, 0.05),
            ("gen_count", 1.4, 0.75, 0.6, 0.5, 0.2),
        ],
    ),
    "feature_signal": (
        "feature = 'gen_count'",
        "stage positive_mean negative_mean roc_auc",
        [("churn", 0.5, 3, 1.5 / 4), ("type", 0, 1, 0)],
    ),
    "churn_by_segment": (
        "dimension = 'plan_tier'",
        "level users vol_users invol_users churn_rate lift",
        [(0, 1, 0, 0, 0, 0), (1, 1, 1, 0, 1, 2), (2, 2, 0, 1, 0.5, 1)],
    ),
    "calibrate_churn_scores": (
        "true",
        "user_id calibrated_prob",
        list(zip("abcdewxyz", [0, 0.5, 1, 0.5, 0.5, 0, 0.5, 1, 0.5])),
    ),
    "class_distribution": (
        "cohort = 'test' OR size_rank = 3",
        "churn_class users share size_rank",
        [
            (FAILS, 1, 0.25, 2),
            (STAYS, 1, 0.25, 3),
            ("unlabelled", 1, 0.2, 3),
            (LEAVES, 2, 0.5, 1),
        ],
    ),
    "status_preview": ("true", "*", list(zip("wxyz", [STAYS, LEAVES, FAILS, LEAVES]))),
    "two_stage_confusion": (
        "users > 0",
        "actual predicted share_of_actual share_of_predicted weighted_f1",
        [
            (FAILS, FAILS, 1, 1, 0.75),
            (STAYS, STAYS, 0.5, 1, 0.75),
            (STAYS, LEAVES, 0.5, 0.5, 0.75),
            (LEAVES, LEAVES, 1, 0.5, 0.75),
        ],
    ),
    "threshold_sweep": (
        "stage = 'churn'",
        "threshold tp fp recall false_positive_rate f1",
        [
            (LOW, 2, 2, 1, 1, 2 / 3),
            (MIDDLE, 2, 1, 1, 0.5, 0.8),
            (HIGH, 1, 0, 0.5, 0, 2 / 3),
        ],
    ),
    "risk_deciles": (
        "true",
        "decile churners min_prob lift captured_share",
        [
            (1, 1, HIGH, 2, 0.5),
            (3, 1, MIDDLE, 2, 1),
            (6, 0, MIDDLE, 0, 1),
            (8, 0, LOW, 0, 1),
        ],
    ),
    "attribution_summary": (
        "importance_rank <= 3",
        "*",
        [
            ("fail_count", 1, 0.75, -0.5, 1.5, 0.375),
            ("gen_count", 2, 0.5, -0.5, 0.5, -1.0625),
            ("payment_fail_rate", 3, 0, 0, 0, 0),
        ],
    ),
    "attribution_spread": (
        "feature = 'gen_count'",
        "band_center users min_value mean_value max_value",
        [(-0.5, 1, 6, 6, 6), (0.5, 3, 0, 1 / 3, 1)],
    ),
    "reason_frequency": ("true", "*", [(FAILS, "fail_count", 1, 1, 1, 1.5)]),
    "user_profiles": (
        "user_id < 'z'",
        "user_id role first_feature array_join(used_models,'+')",
        [
            ("w", "", "", "image_b+video_a"),
            ("x", "éditeur", "Ads", "image_b"),
            ("y", "", "", ""),
        ],
    ),
    "model_picks_from_usage": (
        "true",
        "*",
        [
            ("fallback", 1, "video_a", 3),
            ("fallback", 2, "image_b", 2),
            ("fallback", 3, "image_a", 1),
            ("goal.Ads", 1, "image_b", 1),
            ("role.éditeur", 1, "image_a", 1),
            ("role.éditeur", 2, "image_b", 1),
            ("role.éditeur", 3, "video_a", 1),
        ],
    ),
    "recommendation_demand": (
        "true",
        "*",
        [
            ("image_a", 1, 0, 0, None),
            ("image_b", 0, 1, 2, 0.5),
            ("video_a", 1, 1, 1, 2),
        ],
    ),
    "outreach_queue": (
        "true",
        "queue_no user_id band expected_churners",
        [
            (1, "x", "high", MIDDLE),
            # Two risk factors: a high-risk country, and every payment failed.
            (2, "y", "medium", MIDDLE + HIGH),
            (3, "z", "medium", 2 * MIDDLE + HIGH),
        ],
    ),
    "campaign_summary": (
        "lifetime_spend > 0",
        "churn_type users share spend_at_risk avg_discount_pct",
        [
            (FAILS, 1, 0.25, 100 * HIGH, 29),
            (STAYS, 1, 0.25, 8 * LOW, None),
            (LEAVES, 1, 0.25, 4 * MIDDLE, None),
        ],
    ),
    "discount_offer_ledger": (
        "user_id >= 'y'",
        "user_id run_month churn_type previous_type discount_pct offered_month",
        [
            ("y", JANUARY, LEAVES, None, None, None),
            ("y", FEBRUARY, FAILS, LEAVES, 29, FEBRUARY),
            ("y", MARCH, FAILS, FAILS, None, FEBRUARY),
            ("z", FEBRUARY, LEAVES, None, None, None),
            ("z", MARCH, LEAVES, LEAVES, None, None),
        ],
    ),
}


def make_stump(feature, threshold, left_value, right_value, left_cover=1.0):
    leaves = {
        2: Node(LEAF, 0.0, left_value, left_cover),
        3: Node(LEAF, 0.0, right_value, 1.0),
    }
    return {1: Node(feature, threshold, 0.0, left_cover + 1), **leaves}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, small_folder):
    """Write the test warehouse without ``model_picks``, so recommendations derive from usage."""
    tables_to_copy = ("country_tiers", "feature_catalog", "wordings")
    folder = made_up.write_warehouse(
        tmp_path_factory.mktemp("tiny"), TABLES, small_folder, tables_to_copy
    )
    failure_tree = make_stump("fail_count", 0, -1.0, 1.0, 3.0)
    usage_tree = make_stump("gen_count", 1, 0.5, -0.5)
    ensembles = {
        "churn": Ensemble([failure_tree, usage_tree]),
        "type": Ensemble([failure_tree]),
    }
    write_trees(spark, ensembles, folder)
    return folder


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    condition, columns, expected_rows = EXPECTED_RESULTS[name]
    result = (
        get_all_queries()[name](spark, folder)
        .filter(condition)
        .selectExpr(*columns.split())
    )
    assert sorted(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected_rows
    ]


def test_monthly_campaign_is_idempotent_after_partial_failure(
    spark, folder, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, folder)
    ledger = OfferLedger(spark, str(tmp_path))
    model = build_calibrated_model(
        warehouse.tables, warehouse.ensembles, warehouse.settings
    )
    inputs = warehouse.tables, model, warehouse.settings.tiers
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "_record_offers", lambda run: None)
        assert ledger.run_month(FEBRUARY, *inputs)
    assert ledger.run_month(MARCH, *inputs)
    assert not ledger.run_month(FEBRUARY, *inputs)
    with pytest.raises(ValueError, match="cannot follow"):
        ledger.run_month(JANUARY, *inputs)
    assert ledger.offers().collect() == [("y", FEBRUARY, 29)]
    assert ledger.history().count() == 8


def test_derived_model_picks_are_logged_and_loadable_as_settings(
    spark, folder, tmp_path, caplog
):
    get_all_queries()["model_picks_from_usage"](spark, folder, str(tmp_path))
    model_picks = Settings(spark, str(tmp_path)).model_picks
    assert model_picks["fallback"] == ["video_a", "image_b", "image_a"]
    report = get_all_queries()["retention_report"](spark, folder)
    assert "image_a" in report.filter("user_id = 'x'").first().recommended_action
    assert "has no model_picks.parquet" in caplog.text
    assert "models that are used most" in caplog.text
