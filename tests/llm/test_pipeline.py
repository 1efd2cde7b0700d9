"""Tests for each corpus pipeline stage, using sample documents, injected rows and edge cases."""

import shutil
from itertools import accumulate

import pytest

import corpus_pipeline
from holdfast.llm import queries
from holdfast.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    plain_words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
JUNK, COPY, NEAR_COPY, LEAK, FRESH = range(5_001, 5_006)


def with_all_columns(docs):
    return docs.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )


def test_each_stage_transforms_previous_stage_output(spark, medium_folder):
    docs = queries.read(spark, medium_folder, "documents")
    high_quality = queries.read(spark, medium_folder, "labels").filter("quality = 1")
    original = (
        docs.join(high_quality, "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
        .first()
    )
    item = queries.read(spark, medium_folder, "benchmark").first()
    words = original.text.split(" ")
    injected = {
        JUNK: "### ".join(words[::3]),
        COPY: original.text,
        NEAR_COPY: replace_random_words(original.text, 0, 2),
        LEAK: " ".join([*words[::2], item.text]),
        FRESH: " ".join(reversed(words)),
    }
    docs = docs.unionByName(
        documents(spark, injected.items()), allowMissingColumns=True
    )

    outputs = {"input": collect_by_id(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_folder), name)
        assert name == "token_files" or docs.columns == COLUMNS
        outputs[name] = collect_by_id(docs)
    snapshots = list(outputs.values())
    assert all(
        after.keys() <= before.keys() for before, after in zip(snapshots, snapshots[1:])
    )
    assert (
        len(collect_by_id(high_quality).keys() - outputs["quality"].keys())
        <= 0.01 * high_quality.count()
    )
    assert injected.keys() & outputs["quality"].keys() == {COPY, NEAR_COPY, LEAK, FRESH}
    assert injected.keys() & outputs["near_duplicates"].keys() == {LEAK, FRESH}
    assert injected.keys() & outputs["decontamination"].keys() == {FRESH}

    word_counts = [
        (row["lang"], len(plain_words(row["text"])))
        for row in outputs["mixing"].values()
    ]
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        share = sum(n for doc_lang, n in word_counts if doc_lang == language) / sum(
            n for _, n in word_counts
        )
        assert share == pytest.approx(weight, abs=0.05)
    assert outputs["token_files"].keys() == outputs["mixing"].keys()
    token_rows = [row for _, row in sorted(outputs["token_files"].items())]
    end_offsets = list(accumulate(row["n_tokens"] for row in token_rows))
    assert [row["start"] for row in token_rows] == [0, *end_offsets[:-1]]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_folder, name, stage):
    result = stage(
        spark, with_all_columns(documents(spark, EDGE_CASE_ROWS)), small_folder
    )
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    assert (
        set(ids) <= EDGE_CASE_IDS
        if name in ("quality", "mixing")
        else set(ids) == EDGE_CASE_IDS
    )


def test_empty_input_returns_no_tokens(spark, small_folder, tmp_path):
    with_all_columns(documents(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels", "benchmark"):
        shutil.copy(f"{small_folder}/{table}.parquet", tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
