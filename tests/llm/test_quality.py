"""Tests for the pairwise quality ranker: held-out accuracy, ranking and quantile threshold."""

import random
import zlib

import numpy as np
import pytest

from holdfast.llm import quality, queries
from holdfast.sources.small import create_small_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_label_table,
    random_text,
)
from tests.support import collect_as_dict, records


def test_quality_scores_are_accurate_on_held_out_labels(spark, medium_folder):
    scores = collect_by_id(queries.quality_scores(spark, medium_folder))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    train_labels = collect_by_id(
        queries.training_labels(spark, medium_folder, "quality")
    )
    assert not any(scores[doc_id]["held_out"] for doc_id in train_labels)
    labels = collect_as_dict(
        queries.read(spark, medium_folder, "labels"), "doc_id", "quality"
    )
    for label in (0, 1):
        held_out_ids = [
            n for n in labels.keys() - train_labels.keys() if labels[n] == label
        ]
        assert np.mean([scores[n]["predicted"] == label for n in held_out_ids]) >= 0.9


def test_ranker_recovers_order_from_noisy_preferences(spark):
    # Synthetic texts whose quality drops as the id grows, because more words get a "##" suffix.
    rng = random.Random(0)
    rows = [(n, random_text(n, 200).replace(" ", "## ", n)) for n in range(120)]
    pairs = [
        sorted(rng.sample(range(0, 120, 2), 2), reverse=n % 10 == 0)
        for n in range(2_000)
    ]
    pairs += [(None, 3), (4, 999), (6, 6)]
    features = quality.text_features(documents(spark, rows))
    ranker = quality.Ranker.fit(
        features, create_small_table(spark, pairs, "winner long, loser long")
    )
    strengths = collect_as_dict(
        features.withColumn("strength", ranker.strength()), "doc_id", "strength"
    )
    held_out_ids = range(1, 120, 2)
    assert np.corrcoef(held_out_ids, [strengths[n] for n in held_out_ids])[0, 1] < -0.95


@pytest.mark.parametrize(
    "share, dropped", [(0, 0), (0.2, 2), (0.4, 2), (0.7, 7), (1, 9)]
)
def test_threshold_uses_exact_quantile_and_keeps_ties(spark, share, dropped):
    values = [-900.0, -2.0, 0.5, 0.5, 0.5, 0.5, 1.0, 3.0, 40.0, 900.0]
    strengths_df = create_small_table(
        spark, enumerate(values), "doc_id long, strength double"
    )
    kept_by_id = collect_as_dict(
        quality.threshold_by_quantile(strengths_df, share), "doc_id", "kept"
    )
    assert kept_by_id == {doc_id: doc_id >= dropped for doc_id in range(10)}


def test_scoring_handles_edge_case_rows_and_labels(spark):
    labels = [
        (8, 1),
        (8, 1),
        (5, 1),
        (2, 0),
        (6, 0),
        (4, None),
        (None, 0),
        (77, 0),
        (7, 3),
    ]
    rows = records(
        quality.score_quality(
            documents(spark, EDGE_CASE_ROWS), make_label_table(spark, labels)
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row in rows}
    assert [kept_by_id[doc_id] for doc_id in (8, None, 1, 2)] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_single_class_labels_keep_all_documents(spark, rows):
    scored_df = quality.score_quality(
        documents(spark, rows), make_label_table(spark, [(8, 0)])
    )
    assert [(row.score, row.kept) for row in scored_df.collect()] == [
        (0.5, True)
    ] * len(rows)
