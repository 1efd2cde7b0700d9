"""Tests for compression rules: counts against a Python reference, and each rejection reason."""

import base64
import random
import re
import string
from collections import Counter

import zstandard

from holdfast.llm import queries
from holdfast.llm.compression import evaluate_compression_rules
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, documents, random_text
from tests.support import physical_plan, records


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_python_reference(spark, small_folder):
    sample_docs = queries.read(spark, small_folder, "documents").selectExpr(
        "doc_id + 100", "text"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a b c A b c\n \n \nx\nx\nx\r"),
        *sample_docs.collect(),
    ]
    actual = records(evaluate_compression_rules(documents(spark, rows)))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        expected = reference_counts(dict(rows)[row["doc_id"]] or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_rejects_with_expected_reason(spark):
    # Synthetic noise and filler with no repeated word trigrams.
    rng = random.Random(0)
    noise = " ".join(base64.b85encode(rng.randbytes(16)).decode() for _ in range(200))
    filler = " ".join(f"{'placeholder' * 4}{i}" for i in range(100))
    cases = {
        None: random_text(1, 600),
        "too_short": random_text(2, 49),
        "repeated_words": " ".join([random_text(3, 40)] * 2),
        "repetitive": filler,
        "incompressible": noise,
        "bad_chunks": f"{filler} {noise}",
    }
    actual = collect_by_id(
        evaluate_compression_rules(documents(spark, enumerate(cases.values())))
    )
    for doc_id, (reason, text) in enumerate(cases.items()):
        assert (actual[doc_id]["reason"], actual[doc_id]["kept"]) == (
            reason,
            reason is None,
        )
        assert actual[doc_id]["ratio"] == len(
            zstandard.compress(text.encode(), 3)
        ) / len(text)
    assert actual[0]["max_ratio"] < actual[1]["max_ratio"]


def test_rejects_random_letters_but_keeps_cjk_text(spark):
    # Synthetic texts: uniformly random letters, and CJK ideographs with Zipf-like frequencies.
    rng = random.Random(1)
    letters = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(900)
    )
    cjk_chars = [chr(code) for code in rng.sample(range(0x4E00, 0x9FFF), 3_000)]
    weights = [1 / (rank + 5) for rank in range(len(cjk_chars))]
    ideographs = " ".join(
        "".join(rng.choices(cjk_chars, weights, k=25)) for _ in range(120)
    )
    actual = collect_by_id(
        evaluate_compression_rules(documents(spark, enumerate([letters, ideographs])))
    )
    assert [actual[doc_id]["reason"] for doc_id in (0, 1)] == ["incompressible", None]
    assert actual[1]["ratio"] > actual[0]["max_ratio"]


def test_keeps_high_quality_documents_without_shuffle(spark, medium_folder):
    result = queries.compression_bands(spark, medium_folder)
    assert "Exchange" not in physical_plan(result)
    high_quality = queries.read(spark, medium_folder, "labels").filter("quality = 1")
    assert (
        result.join(high_quality, "doc_id")
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_compression_rules(documents(spark, [])).collect() == []
