"""Tests for license detection: the template automaton against a regex, and example scans."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.license_texts import TEMPLATES
from holdfast.llm.licenses import Automaton, TemplateSet, scan_licenses
from holdfast.llm.words import ALPHANUMERIC, WordBatch
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import records

ALL_TEMPLATES = TemplateSet(TEMPLATES)
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find_labels(matcher, *texts):
    words = WordBatch([text.encode() for text in texts], ALPHANUMERIC)
    return [
        {match.label for match in matches}
        for matches in matcher.matches(words, words.gram_hashes(2))
    ]


def render_template(markup, with_optional):
    text = re.sub(r'<<var;.*?original="(.*?)".*?>>', r"\1", markup)
    optional_pattern = re.compile("<<beginOptional>>([^<]*)<<endOptional>>")
    while optional_pattern.search(text):
        text = optional_pattern.sub(r" \1 " if with_optional else " ", text)
    return text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(["a b", "a", "b", "c", "d", "7", "c d"]), max_size=10))
def test_automaton_matches_equivalent_regex(fragments):
    markup = """c <<beginOptional>>d <<beginOptional>>a<<endOptional>><<endOptional>> a b
                <<var;name="n";original="7";match="[7a]( [7a])?|">> c"""
    text = " ".join(fragments)
    regex_match = re.search(r"c (d (a )?)?a b ([7a] ){0,2}c", text)
    assert find_labels(TemplateSet([("x", markup)]), text) == [
        {"x"} if regex_match else set()
    ]


@pytest.mark.parametrize("with_optional", [True, False])
def test_each_template_matches_only_its_own_text(with_optional):
    license_texts = [
        f"Before. {render_template(markup, with_optional)} After."
        for _, markup in TEMPLATES
    ]
    assert find_labels(ALL_TEMPLATES, *license_texts) == [
        {label} for label, _ in TEMPLATES
    ]


def test_allows_changes_to_variables_but_not_required_text():
    text = render_template(TEMPLATES[0][1], False)
    commented = text.replace("THE AUTHORS", "Example Widgets Ltd. & friends").replace(
        "\n", "\n # "
    )
    altered = text.replace("free of charge", "for a fee"), text.replace(
        "sell", "not sell"
    )
    truncated = text[: text.index("merge")], text[text.index("merge") :]
    assert find_labels(ALL_TEMPLATES, commented.swapcase(), *altered, *truncated) == [
        {"mit"},
        *[set()] * 4,
    ]


@pytest.mark.parametrize(
    "markup", ["a b <<beginOptional>>", "a b <<endOptional>>", "<<x>>", "a"]
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        Automaton("broken", markup)


def test_query_license_name_counts_match_naive_search(spark, small_folder, tmp_path):
    sample_docs = queries.read(spark, small_folder, "documents").selectExpr(
        "doc_id + 100", "text"
    )
    rows = [
        (20, "CC-BY cc_by; Apache\nLICENSE, émit license"),
        (21, f"{LONG_TEXT} MIT license"),
    ]
    rows += [
        (22, "Licensed under CC BY-NC 4.0."),
        *EDGE_CASE_ROWS,
        *sample_docs.collect(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = records(queries.license_labels(spark, str(tmp_path)))
    assert len(actual) == len(rows)
    for row in actual:
        text = (dict(rows)[row["doc_id"]] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        labels_by_offset = {
            offset: label
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
    results = {row["doc_id"]: (row["labels"], row["score"]) for row in actual}
    assert [results[doc_id] for doc_id in (1, 21, 22)] == [
        ("", 0),
        ("mit", 0.5),
        ("cc-by,cc-by-nc-4.0", 1),
    ]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
