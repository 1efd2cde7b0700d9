"""Tests for the toxicity classifier: held-out accuracy and the counterfactual penalty."""

import random
import string
import zlib

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    ToxicitySettings,
    generate_counterfactuals,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_label_table,
    random_text,
)
from tests.support import collect_as_dict, records


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic labelled posts where one identity term occurs only with insults, many rare."""
    insults = [
        f"dolt{n}q"[::-1] if n % 3 == 0 else ("vile", "foul")[n % 2] for n in range(150)
    ]
    posts = [
        f"{random_text(n, 8)}. Every deaf neighbour is {word}!"
        for n, word in enumerate(insults)
    ]
    posts += [
        f"{random_text(n, 8)}. Every young neighbour is kind{n}." for n in range(450)
    ]
    labels = [(doc_id, int(doc_id < 150)) for doc_id in range(600)]
    edge_case_labels = [(None, 1), (0, 1), (5, None), (9_999, 1)]
    return documents(spark, enumerate(posts)), make_label_table(
        spark, labels + edge_case_labels
    )


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(
    spark, biased
):
    eval_docs = [
        "A deaf friend came.",
        "A young friend came.",
        "You are vile.",
        f"{LONG_TEXT} “FOUL”",
    ]
    eval_docs = documents(spark, enumerate(eval_docs))
    baseline_scores, debiased_scores = (
        collect_as_dict(
            ToxicityModel.fit(*biased, settings).score(eval_docs), "doc_id", "score"
        )
        for settings in (ToxicitySettings(counterfactual_weight=0), ToxicitySettings())
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.2 and abs(debiased_scores[0] - debiased_scores[1]) < 0.05
    )
    assert debiased_scores[2] > 0.5 and debiased_scores[3] > 0.5


def test_detects_rare_insults_in_large_vocabulary(spark):
    # Use random strings as placeholder insults.
    rng = random.Random(5)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(210)]
    common, rare = insults[:200], insults[200:]
    toxic_words = common * 8 + rare * 6
    posts = [f"you are {word}" for word in toxic_words + ["kind"] * 5_000]
    labels = make_label_table(
        spark, [(n, int(n < len(toxic_words))) for n in range(len(posts))]
    )
    model = ToxicityModel.fit(documents(spark, enumerate(posts)), labels)
    scored_df = model.score(documents(spark, enumerate(["kind", *rare])))
    assert collect_as_dict(scored_df, "doc_id", "toxic") == {
        n: n > 0 for n in range(len(rare) + 1)
    }


def test_counterfactuals_swap_whole_terms_within_identity_category():
    pairs = list(
        generate_counterfactuals(
            "A mango. The Hindu woman sang!\nBlackboard", IDENTITY_TERMS, 3
        )
    )
    assert {original for original, _ in pairs} == {" the hindu woman sang"}
    assert {swapped.split()[2] for _, swapped in pairs} == {"man", "girl", "boy"}
    religion_terms = {swapped.split()[1] for _, swapped in pairs}
    assert len(religion_terms) == 3 and religion_terms < set(
        IDENTITY_TERMS[1].split()
    ) - {"hindu"}


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, medium_folder):
    scores = collect_by_id(queries.toxicity_scores(spark, medium_folder))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    train_labels = collect_by_id(queries.training_labels(spark, medium_folder, "toxic"))
    assert not any(scores[doc_id]["held_out"] for doc_id in train_labels)
    labels = collect_as_dict(
        queries.read(spark, medium_folder, "labels"), "doc_id", "toxic"
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out_ids = [
            n for n in labels.keys() - train_labels.keys() if labels[n] == label
        ]
        assert (
            np.mean([scores[n]["predicted"] == label for n in held_out_ids])
            >= min_recall
        )


@pytest.mark.parametrize(
    "rows, labels",
    [
        (EDGE_CASE_ROWS, [(1, 0), (2, 0), (5, 1), (8, 0)]),
        (EDGE_CASE_ROWS, []),
        ([], [(1, 1)]),
    ],
    ids=["odd", "unlabelled", "empty"],
)
def test_edge_case_rows_are_scored_as_non_toxic(spark, rows, labels):
    docs = documents(spark, rows)
    scored_rows = records(
        ToxicityModel.fit(docs, make_label_table(spark, labels)).score(docs)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 < row["score"] < 0.5 and not row["toxic"] for row in scored_rows)
