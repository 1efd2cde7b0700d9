"""Tests for word splitting and hashing against a pure-Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import corpus
from holdfast.llm.words import ALPHANUMERIC, WordBatch
from tests.llm.texts import documents
from tests.support import physical_plan

TEXTS = st.lists(st.text("aAb é\n\t\x00,9", max_size=60).map(str.encode), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    batch = WordBatch(texts)
    words_per_text = [text.lower().split() for text in texts]
    assert list(batch) == [word for words in words_per_text for word in words]
    ngrams = [
        ngram
        for words in words_per_text
        for ngram in zip(*(words[offset:] for offset in range(width)))
    ]
    hashes = batch.windows(width)[1].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_alphanumeric_mode_splits_on_punctuation(texts):
    expected = [len(re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())) for text in texts]
    assert WordBatch(texts, ALPHANUMERIC).counts.tolist() == expected


def test_hash_uses_every_byte_of_long_words():
    words = [
        b"a" * size + suffix for size in range(70) for suffix in (b"b", b"c", b"c\0")
    ]
    assert len(set(WordBatch(words).hashes)) == len(words)


def test_slices_are_bounded_and_do_not_split_texts():
    texts = [b"x" * size for size in (0, 40, 40, 40, 500, 0, 10)]
    chunks = [
        chunk
        for chunk, _ in corpus.slices([pa.record_batch({"text": texts})], size=100)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) < 100 for chunk in chunks)


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    assert sorted(corpus.deduplicate_by_id(documents(spark, rows)).collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_ids_are_broadcast_only_within_size_threshold(
    spark, monkeypatch, no_auto_broadcast
):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(5)])
    # The three consecutive ids pack into a single bitmap row of two integers.
    for max_bytes, expect_broadcast in ((2 * 16, True), (2 * 16 - 1, False)):
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_bytes)
        remaining_df = corpus.without_ids(docs, docs.filter("doc_id < 3"))
        assert ("Broadcast" in physical_plan(remaining_df)) == expect_broadcast
        assert remaining_df.count() == 2
