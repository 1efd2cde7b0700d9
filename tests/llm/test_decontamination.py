"""Tests for benchmark decontamination on synthetic questions and against a substring search."""

import pytest

from holdfast.llm import decontamination, queries
from holdfast.operators import joins
from holdfast.sources.scratch import materialize
from holdfast.sources.small import create_small_table
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    runs_python,
)
from tests.support import physical_plan, shuffled_bytes

QUESTION = (
    "{0} drives {2} {3} to visit {1}, and then {0} walks another {4} {3} with {1} along the river. "
    "How far has {5} travelled in all, given that the first leg was {6} {3} long?"
)
ORIGINAL = QUESTION.format("Anna", "Ben", "12", "km", "3.5", "Anna", "12")
PLAIN = random_text(50, 40)
BRIEF = random_text(51, 9)

ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PLAIN),
    (3, BRIEF),
    (4, "one"),
    (5, None),
    (6, ""),
]
ITEMS += [(None, random_text(52, 20)), (7, " ".join(map(str, range(30))))]

CONTAMINATED_DOCS = {
    100: ORIGINAL,
    101: QUESTION.format("Zoë", "Omar", "1,250", "miles", "7", "Zoë", "1,250"),
    102: ORIGINAL.lower(),
    103: ORIGINAL.upper().replace(" ", "\n").replace(",", " -"),
    104: " ".join(PLAIN.split()[5:18]),
    105: " ".join([*PLAIN.split()[:10], "inserted", *PLAIN.split()[10:20]]),
    106: BRIEF,
    107: f"{LONG_TEXT} {PLAIN} {BRIEF}",
    108: random_text(52, 20),
}
CLEAN_DOCS = {
    200: QUESTION.format("Zoë", "Omar", "40", "miles", "7", "Lena", "15"),
    201: QUESTION.format("Omar", "Omar", "40", "miles", "7", "Omar", "15"),
    202: " ".join(PLAIN.split()[5:17]),
    203: " ".join(map(str, range(100, 160))),
    204: "Omar drives 12 km to visit Ben, and then he sleeps.",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_table(spark, ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"{random_text(n, 30)} {text} {random_text(-n, 30)}")
        for n, text in (CONTAMINATED_DOCS | CLEAN_DOCS).items()
    ]
    return documents(spark, [*rows, *EDGE_CASE_ROWS])


def test_flags_only_copies_and_consistent_slot_substitutions(docs, benchmark):
    report = decontamination.contamination_report(docs, benchmark)
    assert not runs_python(physical_plan(report))
    rows = collect_by_id(report)
    assert rows.keys() == {*CONTAMINATED_DOCS, *CLEAN_DOCS, *EDGE_CASE_IDS}
    assert {
        doc_id for doc_id, row in rows.items() if row["contaminated"]
    } == CONTAMINATED_DOCS.keys()
    assert [rows[doc_id]["coverage"] for doc_id in range(100, 106)] == [
        1,
        1,
        1,
        1,
        13 / 40,
        20 / 40,
    ]
    assert [rows[doc_id]["n_changed_slots"] for doc_id in range(100, 104)] == [
        0,
        11,
        0,
        0,
    ]
    assert [
        (rows[doc_id]["n_items"], rows[doc_id]["item_id"]) for doc_id in (100, 107)
    ] == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    "limit", [decontamination.MAX_BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_slot_heavy_and_short_items_get_full_coverage(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", limit)
    # Synthetic benchmark questions.
    items = [
        "What is the median of 12, 15, 7, 9, 21, 33, 4, 18, 27, 30?",
        "Which River Flows Through Vienna, Budapest And Belgrade To The Sea?",
        "2, 3, 5, 7, 11, 13, 17, 19, 23, 29",
        "Who painted the blue barn?",
        f"{random_text(60, 15)} 1 2 3 4 5 6 6 6 6 6",
    ]
    variants = {
        10: "What is the median of 1, 2, 3, 4, 5, 6, 70, 80, 90, 100?",
        11: items[1].capitalize(),
        12: f"{random_text(60, 15)} 1 2 3 4 5 50 60 70 80 90",
        20: " ".join(map(str, range(100, 160))),
        21: "Ten Things That Every Young Gardener Should Know About Growing Roses",
        22: "Omar painted the blue barn.",
    }
    rows = [
        (n, f"{random_text(n, 30)} {text}")
        for n, text in [*enumerate(items), *variants.items()]
    ]
    benchmark = create_small_table(spark, enumerate(items), "item_id long, text string")
    leaks = decontamination.find_leaks(documents(spark, rows), benchmark)
    assert sorted(
        leaks.select("doc_id", "item_id", "coverage", "n_changed_slots").collect()
    ) == [
        *((n, n, 1, 0) for n in range(len(items))),
        (10, 0, 1, 10),
        (11, 1, 1, 0),
        (12, 4, 20 / 25, 0),
    ]


def test_large_benchmark_uses_shuffle_join_with_same_result(
    docs, benchmark, monkeypatch, no_auto_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    leaks = decontamination.find_leaks(docs, benchmark)
    assert "Broadcast" not in physical_plan(leaks)
    assert {row.doc_id for row in leaks.collect()} == CONTAMINATED_DOCS.keys()


def test_large_benchmark_does_not_shuffle_unmatched_ngrams(
    spark, docs, benchmark, monkeypatch, no_auto_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    materialized_docs = materialize(docs, "documents")
    bytes_before = shuffled_bytes(spark)
    leaks = decontamination.find_leaks(materialized_docs, benchmark).collect()
    assert {row.doc_id for row in leaks} == CONTAMINATED_DOCS.keys()
    assert shuffled_bytes(spark) - bytes_before < 0.2 * len(LONG_TEXT)


def test_empty_inputs_have_no_contamination(spark, docs, benchmark):
    clean_docs = decontamination.drop_contaminated(docs, benchmark.limit(0))
    assert clean_docs.columns == docs.columns and clean_docs.count() == docs.count()
    assert (
        decontamination.contamination_report(documents(spark, []), benchmark).collect()
        == []
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_folder):
    items = [
        row.text for row in queries.read(spark, medium_folder, "benchmark").collect()
    ]
    rows = queries.read(spark, medium_folder, "documents").collect()
    expected = {row.doc_id for row in rows if any(item in row.text for item in items)}
    actual = queries.benchmark_contamination(spark, medium_folder).filter(
        "contaminated"
    )
    assert expected and collect_by_id(actual).keys() == expected
