"""Tests for evaluation metrics against hand-computed values, and approximate query error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from holdfast.operators import metrics
from holdfast.queries import evaluation, explanations, monitoring, scoring, usage
from holdfast.sources.small import create_small_table
from tests.support import expected, collect_as_dict, pairwise_auc, records


def make_examples(spark, labels, scores):
    df = create_small_table(spark, zip(labels, scores), "label int, score double")
    return df.selectExpr("'churn' AS stage", "*", "score > 0.5 AS predicted")


def rank_error(sorted_values, value, target_rank):
    """Return the distance from a zero-based target rank to the nearest index of ``value``."""
    first = bisect_left(sorted_values, value)
    last = bisect_right(sorted_values, value) - 1
    assert first <= last
    return max(first - target_rank, target_rank - last, 0)


def test_classification_report_rows(spark):
    confusion_counts = metrics.stage_confusion_counts(
        make_examples(spark, [1, 1, 1, 0], [0.9, 0.9, 0.1, 0.1])
    )
    report_df = metrics.classification_report_rows(confusion_counts)
    assert collect_as_dict(
        report_df.where("stage = 'churn' AND accuracy = 0.75"), "line", "f1"
    ) == pytest.approx(
        {"class_0": 2 / 3, "class_1": 0.8, "macro": 11 / 15, "weighted": 23 / 30}
    )
    assert set(
        collect_as_dict(report_df.where("stage = 'type'"), "line", "f1").values()
    ) == {0}


def test_average_precision_is_not_interpolated(spark):
    row = metrics.ranking_metrics(
        make_examples(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert (row.roc_auc, row.average_precision) == pytest.approx((0.75, 5 / 6))


def test_roc_auc_gives_ties_half_credit_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    scores = [rng.randrange(40) / 40 for _ in range(600)]
    labels = [int(rng.random() < score) for score in scores]
    row = metrics.ranking_metrics(make_examples(spark, labels, scores)).first()
    assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores))


def test_binned_roc_auc_is_within_tolerance_when_all_scores_share_a_bin(spark):
    labels = [0] * 50 + [1] * 50
    scores = [0.5 + i * 1e-9 for i in range(100)]
    estimate_df = metrics.approx_roc_auc(
        make_examples(spark, labels, scores), ["stage"]
    )
    assert estimate_df.first().roc_auc == 1


def test_approx_roc_auc_is_within_tolerance(spark, medium_folder):
    exact = expected("exact_roc_auc_by_tier", medium_folder).to_pylist()
    estimates = records(evaluation.approx_roc_auc(spark, medium_folder))
    actual_auc, expected_auc = (
        {tuple(row.values())[:-1]: row["roc_auc"] for row in rows}
        for rows in (estimates, exact)
    )
    assert actual_auc == pytest.approx(expected_auc, abs=0.005)


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_approx_active_users_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = expected("exact_active_users", folder).to_pylist()
    estimates = records(usage.approx_active_users(spark, folder))
    for column in ("daily_users", "users_14d"):
        actual_counts, expected_counts = (
            {tuple(row.values())[:3]: row[column] for row in rows}
            for rows in (estimates, exact)
        )
        assert actual_counts == pytest.approx(expected_counts, rel=0.03, abs=1)


def test_approx_threshold_is_within_rank_error_bound(spark, medium_folder):
    users = expected("score_users", medium_folder).to_pandas().query("cohort == 'test'")
    row = scoring.approx_decision_threshold(spark, medium_folder).first()
    neg_scores = sorted(-users.churn_prob.round(12))
    neg_threshold = -round(row.cohort_threshold, 12)
    assert (row.test_users, row.target_position) == (
        len(users),
        int(len(users) * row.churn_prior),
    )
    assert (
        rank_error(neg_scores, neg_threshold, row.target_position)
        <= 0.001 * len(users) + 1
    )
    assert row.flagged_users == bisect_right(neg_scores, neg_threshold)


def test_feature_quantiles_are_within_rank_error_bound(spark, medium_folder):
    groups = (
        expected("feature_values", medium_folder)
        .to_pandas()
        .groupby(["cohort", "feature"])
    )
    rows = monitoring.approx_feature_quantiles(spark, medium_folder).collect()
    assert len(rows) == len(groups) == 108
    for cohort, feature, n_users, *stats in rows:
        sorted_values = sorted(
            round(value, 9) for value in groups.get_group((cohort, feature)).value
        )
        min_value, *quantiles, max_value = (round(stat, 9) for stat in stats)
        assert (n_users, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            assert (
                rank_error(sorted_values, quantile, probability * n_users - 1)
                <= 0.001 * n_users + 1
            )


def test_sampled_feature_importance_is_within_tolerance(spark, medium_folder):
    exact = (
        expected("attribution_summary", medium_folder)
        .to_pandas()
        .set_index("feature")
        .mean_abs
    )
    sample = explanations.sampled_attribution_summary(
        spark, medium_folder, size=600
    ).toPandas()
    n_labelled_users = expected("labelled_scores", medium_folder).num_rows
    assert set(zip(sample.labelled_users, sample.sampled_users)) == {
        (n_labelled_users, 600)
    }
    estimate = sample.set_index("feature").mean_abs[exact.index]
    assert (estimate - exact).abs().max() <= 0.1 * exact.max()
    assert (estimate[exact == 0] == 0).all()
