"""Tests for paragraph and passage deduplication against a brute-force reference."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from holdfast.llm.paragraphs import DedupRules, remove_duplicate_spans
from holdfast.sources.scratch import materialize
from tests.llm import texts
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    plain_words,
    random_text,
)

PARAGRAPH = random_text(20, 90)
PASSAGE = random_text(21, 50)
SHORT = random_text(22, 49)


def replace_word(text, index):
    words = text.split()
    return " ".join([*words[:index], "changed", *words[index + 1 :]])


def wrap_text(text, width):
    words = text.split()
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


INJECTED_DUPLICATES = [
    (100, f"{random_text(30, 60)}\n{PARAGRAPH}\n{random_text(31, 10)}"),
    (101, f"Intro line\n{replace_word(PARAGRAPH, 45)}\nLast line"),
    (102, f"{random_text(32, 70)} {PASSAGE} {random_text(33, 70)}"),
    (103, "Før " + PASSAGE.upper().replace(" ", "\n", 20) + " après"),
    (104, f"{random_text(34, 70)} {SHORT} {random_text(35, 70)}"),
    (105, f"{random_text(36, 70)}\n{SHORT}"),
    (106, "again and " * 60),
    (110, f"{random_text(40, 20)}\n\n{wrap_text(random_text(41, 96), 12)}"),
    (
        111,
        f"Heading\n \n{wrap_text(replace_word(random_text(41, 96), 48), 11)}\n\nFooter",
    ),
    (112, wrap_text(replace_word(random_text(41, 96), 47), 3)),
    (120, "\n".join([random_text(42, 30), random_text(43, 60), random_text(44, 5)])),
    (
        121,
        "\n".join(
            [
                random_text(44, 5),
                random_text(45, 20),
                replace_word(random_text(42, 30), 0),
            ]
        ),
    ),
    (130, f"Own title\n{random_text(46, 45)}"),
    (131, f"{random_text(47, 45)}\nOwn ending"),
    (132, f"{random_text(48, 40)}\n{random_text(48, 40)}"),
]


def make_corpus():
    rng = random.Random(3)
    pool = [random_text(200 + i, rng.randint(30, 130)) for i in range(12)]

    def make_passage():
        seed = rng.randrange(10**6)
        return (
            random_text(seed, 55)
            if seed % 3 == 0
            else replace_random_words(rng.choice(pool), seed, seed % 4)
        )

    mixed_texts = [
        rng.choice(" \n").join(make_passage() for _ in range(3)) for _ in range(60)
    ]
    return [*INJECTED_DUPLICATES, *enumerate(mixed_texts, 200), *texts.EDGE_CASE_ROWS]


def brute_force_dedup_counts(rows, rules):
    """Return the positions of the repeated words and of the removed words in each document."""
    span_groups, paragraphs = defaultdict(list), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, line_start = plain_words(text), 0
        for start in range(len(words) - rules.min_words + 1):
            ngram_hash = hash(tuple(words[start : start + rules.min_words]))
            span_groups[ngram_hash].append((doc_id, start, rules.min_words))
        lines = []
        for line in map(plain_words, (text or "").split("\n")):
            lines.append((line_start, len(line)))
            line_start += len(line)
        grouped = groupby(lines, lambda line: 0 < line[1] < rules.long_line)
        short_line_blocks = [list(block) for is_short, block in grouped if is_short]
        for start, size in lines + [
            (block[0][0], sum(size for _, size in block)) for block in short_line_blocks
        ]:
            if size >= rules.width:
                paragraph_words = words[start : start + size]
                paragraphs[doc_id, start, size] = texts.reference_shingles(
                    paragraph_words, rules.width
                )
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(paragraphs.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= rules.percent * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    for paragraph, root in texts.reference_components(paragraphs, edges).items():
        span_groups[root].append(paragraph)

    repeated = defaultdict(set)
    removed = defaultdict(set)
    for key, spans in span_groups.items():
        # A duplicate n-gram may overlap its earlier occurrence; a paragraph (tuple key) may not.
        duplicate_spans = {
            b
            for a, b in combinations(sorted(spans), 2)
            if not isinstance(key, tuple) or (a[0], a[1] + a[2]) <= b[:2]
        }
        for doc_id, start, size in spans if duplicate_spans else ():
            repeated[doc_id].update(range(start, start + size))
        for doc_id, start, size in duplicate_spans:
            removed[doc_id].update(range(start, start + size))
    return repeated, removed


@pytest.fixture(scope="module")
def cleaned(spark):
    return collect_by_id(remove_duplicate_spans(documents(spark, make_corpus())))


def test_removed_spans_match_brute_force(cleaned):
    repeated, removed = brute_force_dedup_counts(make_corpus(), DedupRules())
    input_texts = {doc_id: text for doc_id, text in make_corpus() if doc_id is not None}
    assert cleaned.keys() == input_texts.keys()
    for doc_id, row in cleaned.items():
        spans = [
            range(span["first_word"], sum(span.values())) for span in row["removed"]
        ]
        assert [position for span in spans for position in span] == sorted(
            removed[doc_id]
        )
        assert row["n_removed_words"] == len(removed[doc_id])
        assert row["n_repeated_words"] == len(repeated[doc_id])
        words = enumerate(plain_words(input_texts[doc_id]))
        assert plain_words(row["text"]) == [
            word for i, word in words if i not in removed[doc_id]
        ]


def test_removes_near_duplicate_paragraph_and_keeps_original(cleaned):
    assert (
        cleaned[100]["text"] == INJECTED_DUPLICATES[0][1]
        and cleaned[100]["n_repeated_words"] == 90
    )
    assert cleaned[101]["text"] == "Intro line\n\nLast line"
    assert cleaned[101]["n_removed_paragraphs"] == 1


def test_removes_near_duplicate_short_line_block_regardless_of_wrapping(cleaned):
    assert (cleaned[110]["n_repeated_words"], cleaned[110]["n_removed_words"]) == (
        96,
        0,
    )
    assert [cleaned[doc_id]["text"] for doc_id in (111, 112)] == [
        "Heading\n \n\n\nFooter",
        "",
    ]
    assert [cleaned[doc_id]["n_removed_paragraphs"] for doc_id in (111, 112)] == [1, 1]


def test_removes_exact_and_near_duplicate_short_paragraphs(cleaned):
    assert (cleaned[120]["n_repeated_words"], cleaned[120]["n_removed_words"]) == (
        35,
        0,
    )
    assert cleaned[121]["text"] == f"\n{random_text(45, 20)}\n"
    assert cleaned[121]["n_removed_paragraphs"] == 2


def test_line_is_not_duplicate_of_its_enclosing_block(cleaned):
    assert [cleaned[doc_id]["n_repeated_words"] for doc_id in (130, 131)] == [0, 0]
    assert cleaned[132]["text"] == f"{random_text(48, 40)}\n"


def test_removes_duplicate_passages_at_or_above_min_length(cleaned):
    assert cleaned[103]["text"] == "Før  après"
    assert [cleaned[doc_id]["n_removed_words"] for doc_id in (102, 104, 105)] == [
        0,
        0,
        0,
    ]
    assert cleaned[106]["text"].split() == ["again", "and"]


def test_edge_case_texts_are_unchanged(cleaned):
    assert all(
        cleaned[doc_id]["text"] == text
        for doc_id, text in texts.EDGE_CASE_ROWS
        if doc_id
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_materializes_hashes_once_for_identical_paragraphs(spark, monkeypatch):
    materialized = []

    def spy_materialize(df, purpose):
        materialized.append(materialize(df, purpose))
        return materialized[-1]

    monkeypatch.setattr("holdfast.llm.paragraphs.materialize", spy_materialize)
    rows = collect_by_id(
        remove_duplicate_spans(documents(spark, list(enumerate([PARAGRAPH] * 20))))
    )
    assert [rows[doc_id]["n_removed_words"] for doc_id in range(20)] == [0, *[90] * 19]
    for column in ("shingles", "bands", "sketch"):
        assert sum(df.count() for df in materialized if column in df.columns) == 1


def test_lsh_banding_meets_target_recall():
    for recall in (0.9, 0.995, 0.9999):
        bands, rows_per_band = DedupRules(recall=recall).banding()
        assert bands * rows_per_band <= 128
        assert (
            (1 - 0.8**rows_per_band) ** bands
            <= 1 - recall
            < (1 - 0.8**rows_per_band) ** (bands - 1)
        )
    with pytest.raises(ValueError):
        DedupRules(max_hashes=2).banding()
