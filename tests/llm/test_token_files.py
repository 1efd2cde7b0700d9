"""Round-trip tests for Elias-Fano coding and token files, with the tokenizer as the reference."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import elias_fano, encoding, queries
from holdfast.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text
from tests.support import records

TEXT_FRAGMENTS = [*" \t\n\v\f\r\x1c\x85 ́ aΣİé東🙂'7.", "'s", "<|endoftext|>", "word"]


def tokenizer_file(name=queries.TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=30),
    st.integers(1, 40),
)
def test_elias_fano_round_trips_by_index_and_range(values, repeats):
    values = sorted(values * repeats)
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert (
        len(encoded) == len(values)
        and encoded.values(0, len(values)).tolist() == values
    )
    assert [encoded[i] for i in range(0, len(values), 17)] == values[::17]
    assert encoded.values(255, 513).tolist() == values[255:513]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2_000, 100_000).cumsum()
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < np.log2(1_000) + 2.2
    with pytest.raises(ValueError):
        elias_fano.encode(offsets[::-1])


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 16)
    monkeypatch.setattr(encoding, "CACHED_IDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = encoding.Encoder(tokenizer.to_str(), np.dtype("<u2"))
    assert encoder.by_word == by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, sizes = encoder.encode([text.encode() for text in texts])
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, sizes.cumsum())[:-1]
        ]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_ids_in_order(
    spark, tmp_path, many_partitions, small_batches, end_id, dtype
):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + 3 * n, random_text(n, n % 40)) for n in range(300)),
    ]
    folder = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(tokenizer_file())
    manifest = write_token_files(
        documents(spark, rows), str(folder), tokenizer_file(), end_id, 700
    )
    # Simulate a partial file left by a failed task.
    (folder / "tokens-0000000-00000-lost.bin").write_bytes(b"half a file")

    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    )
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), end_id])
        for doc_id, text in sorted_rows
    ]
    actual = records(read_token_files(spark, str(folder)).orderBy("start"))
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == expected
    sizes = [len(ids) for _, ids in expected]
    assert [row["start"] for row in actual] == np.cumsum([0, *sizes[:-1]]).tolist()

    files = manifest.orderBy("start").collect()
    arrays = [
        np.memmap(folder / row.file, dtype, "r", shape=row.n_tokens) for row in files
    ]
    assert len(files) > 8
    assert np.concatenate(arrays).tolist() == [
        token for _, ids in expected for token in ids
    ]
    with TokenFile(str(folder / files[3].file)) as file:
        assert (
            file.find(files[3].last_doc_id).tolist()
            == dict(expected)[files[3].last_doc_id]
        )
        with pytest.raises(KeyError):
            file.find(files[3].last_doc_id - 1)
    with pytest.raises(ValueError):
        TokenFile(str(folder / "tokens-0000000-00000-lost.bin"))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(folder), tokenizer_file(), end_id)


def test_token_offsets_and_checksums_match_reference(spark, small_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    start = 0
    expected = []
    for row in (
        queries.read(spark, small_folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*reference_token_ids(tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_offsets(spark, small_folder).collect()) == expected


def test_empty_input_produces_no_tokens(spark):
    assert queries.tokenize_documents(documents(spark, [])).collect() == []
