"""Tests for isotonic calibration against the min-max formula."""

import numpy as np

from holdfast.operators.calibration import calibrate
from holdfast.sources.small import create_small_table


def test_calibration_matches_min_max_formula(spark, many_partitions):
    rng = np.random.default_rng(0)
    scores = rng.integers(50, 950, 1_500) / 1_000
    churned = (rng.random(len(scores)) < scores**2).astype(int)
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_count, cum_churned = (
        np.append(0, np.bincount(score_indices, weights).cumsum())
        for weights in (None, churned)
    )
    # The fitted value at i is the max over starts <= i of the min over ends >= i of the mean label.
    fitted = [
        (
            (cum_churned[i + 1 :] - cum_churned[: i + 1, None])
            / (cum_count[i + 1 :] - cum_count[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(unique_scores))
    ]
    labelled_df = create_small_table(
        spark, zip(scores, churned), "churn_prob double, churned int"
    )
    eval_scores = np.linspace(0, 1, 2_001)
    actual = calibrate(
        create_small_table(spark, zip(eval_scores), "churn_prob double"), labelled_df
    ).toPandas()
    expected = np.interp(actual.churn_prob, unique_scores, fitted)
    np.testing.assert_allclose(actual.calibrated_prob, expected, atol=1e-12)
    assert calibrate(labelled_df, labelled_df.limit(0)).first().calibrated_prob is None
