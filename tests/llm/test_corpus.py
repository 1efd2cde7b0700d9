"""Tests that selecting documents by ID matches a join and avoids shuffling unselected text."""

from collections import Counter

import pytest

from holdfast.llm import corpus
from holdfast.sources.small import create_small_table
from tests.llm.texts import documents
from tests.support import shuffled_bytes

# Covers bitmap word boundaries, the int64 limits, a duplicate ID and a null ID.
IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 64, 127, 2**63 - 1, None]


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


@pytest.mark.parametrize(
    "limit", [corpus.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_filters_and_replicates_rows_by_id(
    spark, no_auto_broadcast, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", limit)
    docs = documents(spark, [(doc_id, "text") for doc_id in IDS]).selectExpr(
        "0 AS word", "*", "0 AS bits"
    )
    copies = {-(2**63): 1, -1: 3, 1: 0, 63: 1, 64: 2, 65: 1, 2**63 - 1: 1}
    selection = create_small_table(
        spark, [*copies.items(), (None, 1)], "doc_id long, copies int"
    )
    matched_counts = Counter(doc_id for doc_id in IDS if doc_id in copies)
    for select_docs, expected in [
        (corpus.with_ids, matched_counts),
        (corpus.without_ids, Counter(IDS) - matched_counts),
        (
            corpus.repeated,
            Counter(doc_id for doc_id in IDS for _ in range(copies.get(doc_id, 0))),
        ),
    ]:
        result = select_docs(docs, selection)
        assert result.columns == docs.columns and count_doc_ids(result) == expected
    assert (
        count_doc_ids(corpus.annotated(docs, selection.select("doc_id")))
        == matched_counts
    )


def test_limits_text_shuffle_when_only_bitmap_can_be_broadcast(
    spark, no_auto_broadcast, monkeypatch
):
    n_docs, text_bytes = 20_000, 128
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", n_docs)
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    selected_ids = spark.range(0, n_docs, 10).toDF("doc_id")
    for select_docs, max_fraction in [
        (corpus.without_ids, 0.02),
        (corpus.annotated, 0.2),
    ]:
        bytes_before = shuffled_bytes(spark)
        select_docs(docs, selected_ids).write.format("noop").mode("append").save()
        assert shuffled_bytes(spark) - bytes_before < max_fraction * n_docs * text_bytes
