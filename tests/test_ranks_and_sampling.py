"""Tests for exact ranks, running totals and score thresholds."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from holdfast.operators import ranks, scoring
from holdfast.sources.small import create_small_table
from tests.support import collect_as_dict


def test_score_at_rank_is_exact_for_tied_and_clustered_scores(spark):
    rng = random.Random(1)
    scores = [0.0, 1.0, *[0.25] * 70, *(0.6 + rng.random() * 1e-13 for _ in range(128))]
    df = create_small_table(spark, zip(scores), "score double")
    sorted_scores = sorted(scores)
    for rank in (0, 1, 70, 71, 140, 199):
        assert (
            ranks.score_at_rank(df, "score", lambda _, r=rank: r, bins=16)
            == sorted_scores[rank]
        )
    assert ranks.score_at_rank(df.limit(0), "score", lambda _: 0) is None


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 'a', 'b') AS side", "id", "id % 11 AS amount"
    )
    result = ranks.running_totals(
        df, ["side"], [F.desc("id")], {"mass": "amount"}
    ).collect()
    for side in "ab":
        sorted_rows = sorted(
            (row for row in result if row.side == side), key=lambda row: -row.id
        )
        expected_totals = list(accumulate(row.amount for row in sorted_rows))
        assert [row.mass_so_far for row in sorted_rows] == expected_totals
        assert {row.mass_total for row in sorted_rows} == {expected_totals[-1]}


@pytest.fixture
def tenths(spark):
    return spark.range(1, 11).selectExpr("id / 10 AS churn_prob", "0.5D AS invol_prob")


def test_threshold_is_inclusive_and_type_tie_is_voluntary_churn(tenths):
    assert (
        scoring.holdout_threshold(tenths, 0.25)
        == scoring.cohort_threshold(tenths, 0.25)
        == 0.8
    )
    type_counts = Counter(
        collect_as_dict(
            scoring.classify(tenths, 0.8), "churn_prob", "churn_type"
        ).values()
    )
    assert type_counts == {"vol_churn": 3, "not_churned": 7}


@pytest.mark.parametrize(
    "prior, holdout, cohort", [(0.9, 0.1, 0.1), (0, 1, 1), (1, 0.1, 0.1)]
)
def test_threshold_ranks_use_double_precision_and_stay_in_bounds(
    tenths, prior, holdout, cohort
):
    assert scoring.holdout_threshold(tenths, prior) == holdout
    assert scoring.cohort_threshold(tenths, prior) == cohort
