"""Deduplicate paragraphs and passages across a corpus, keeping the first occurrence of each.

Candidate paragraph pairs come from MinHash LSH banding. They are verified by exact Jaccard similarity
and clustered into connected components, and only the earliest member of each is kept. Every line counts
as a paragraph, as does every stanza (consecutive short lines), so hard-wrapped text can be compared.

A passage pasted into the middle of another paragraph leaves the paragraphs too dissimilar to match.
An exact substring pass handles this case by removing every sufficiently long word sequence that
occurred earlier. Anchors selected by winnowing narrow its search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import linking
from holdfast.llm.corpus import (
    annotated,
    list_column,
    map_slices,
    deduplicate_by_id,
    without_ids,
)
from holdfast.llm.linking import SKETCH_WORDS, parity_sketch
from holdfast.llm.repeats import Batches, KeyBatch, find_duplicate_keys
from holdfast.llm.words import (
    WordBatch,
    combine_hashes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    sorted_unique,
)
from holdfast.operators.joins import KeyFilter, salted_join
from holdfast.sources.scratch import materialize

_BYTES_PER_WORD = 5
_BLOCK_WORDS = 32

_PARAGRAPHS_SCHEMA = (
    "doc_id long, first_word int, n_words int, fingerprint binary, shingles array<long>"
)
_SIGNATURES_SCHEMA = (
    "id long, copies long, size int, bands array<long>, sketch array<long>"
)
_SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"""
    doc_id long, n_repeated_words long, n_removed_words long, n_removed_paragraphs long,
    removed {_SPANS_TYPE}, text string
"""


@dataclass(frozen=True)
class DedupRules:
    """Thresholds for detecting duplicate paragraphs and passages.

    Attributes:
        min_words: Minimum length, in words, of a passage removed by the exact substring pass.
        width, percent: N-gram width and Jaccard similarity threshold for paragraphs. A line with
            fewer than ``width`` words has no n-grams and is compared only as part of its stanza.
        recall: Probability that two paragraphs exactly at the threshold collide in at least one band.
        max_hashes: Maximum number of MinHash values per paragraph.
        long_line: Word count at which a line, like a blank line, ends a stanza and is excluded from it.
    """

    min_words: int = 50
    width: int = 5
    percent: int = 80
    recall: float = 0.995
    max_hashes: int = 128
    long_line: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.width <= self.min_words:
            raise ValueError("width must be within 1..min_words")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) that meet ``recall``, maximizing rows per band to reduce collisions."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    1 - (1 - (self.percent / 100) ** rows_per_band) ** n_bands
                    >= self.recall
                ):
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_duplicate_spans(
    docs: DataFrame, rules: DedupRules = DedupRules()
) -> DataFrame:
    """Remove duplicate spans from every text, keeping the first occurrence by id, then position.

    Words are split on ASCII whitespace and compared with ASCII case folding. Texts with no
    duplicates, including null and empty texts, are returned unchanged. Rows with a null id are
    dropped, and rows that share an id are deduplicated, as in ``deduplicate_by_id``.

    Columns, one row per ``doc_id``:
        n_repeated_words: Word count of duplicated paragraphs and passages, including first occurrences.
        n_removed_words, removed: Number of words removed, and their spans as zero-based word offsets.
        n_removed_paragraphs: Number of paragraphs removed as later members of a component. A removed
            stanza counts once, and its lines are not counted separately.
        text: The remaining text. Whitespace around removed spans is preserved.
    """
    docs = deduplicate_by_id(docs)
    candidate_docs = materialize(_find_candidate_docs(docs, rules), "suspects")
    duplicate_spans = _find_duplicate_paragraphs(candidate_docs, rules).unionByName(
        _find_duplicate_passages(candidate_docs, rules), allowMissingColumns=True
    )
    duplicate_spans = materialize(
        _group_by_document(duplicate_spans, rules.min_words), "places"
    )
    remove_spans = partial(_remove_spans, width=rules.min_words)
    changed = map_slices(
        annotated(candidate_docs, duplicate_spans),
        remove_spans,
        _RESULT_SCHEMA,
        duplicate_spans.columns[1:],
    )
    unchanged = without_ids(docs, duplicate_spans)
    empty_spans_expr = f"CAST(array() AS {_SPANS_TYPE})"
    return changed.union(
        unchanged.selectExpr("doc_id", "0L", "0L", "0L", empty_spans_expr, "text")
    )


def _find_paragraphs(
    words: WordBatch, rules: DedupRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets and word counts of lines and stanzas with at least one n-gram, in order."""
    newlines = np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord("\n"))
    after_newlines = words.starts.searchsorted(newlines)
    line_bounds = sorted_unique(np.concatenate([after_newlines, words.bounds]))
    long_lines = np.flatnonzero(np.diff(line_bounds) >= rules.long_line)
    after_blanks = after_newlines[~run_starts(after_newlines)]
    stanza_bounds = sorted_unique(
        np.concatenate(
            [
                line_bounds[long_lines],
                line_bounds[long_lines + 1],
                after_blanks,
                words.bounds,
            ]
        )
    )
    is_multiline = np.diff(line_bounds.searchsorted(stanza_bounds)) > 1
    starts = np.concatenate([stanza_bounds[:-1][is_multiline], line_bounds[:-1]])
    sizes = np.concatenate([np.diff(stanza_bounds)[is_multiline], np.diff(line_bounds)])
    order = np.argsort(starts, kind="stable")
    order = order[sizes[order] >= rules.width]
    return starts[order], sizes[order]


def _band_keys(
    gram_hashes: np.ndarray,
    starts: np.ndarray,
    n_grams: np.ndarray,
    n_bands: int,
    rows: int,
) -> np.ndarray:
    """Compute one LSH key per paragraph and band by hashing the band's MinHash values."""
    shingles = gram_hashes[concat_ranges(starts, n_grams)].astype(np.uint32)
    shingle_offsets = sizes_to_offsets(n_grams)[:-1]
    multipliers = (
        mix64(np.arange(1, n_bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = [
        np.minimum.reduceat(shingles * multiplier, shingle_offsets)
        for multiplier in multipliers
    ]
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
    for row in np.array(minhashes, np.uint64).reshape(rows, n_bands, len(starts)):
        keys = combine_hashes(keys, row)
    return keys.T


def _sliding_reduce(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of ``width`` values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reduce(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _select_anchors(words: WordBatch, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the half-length n-gram with the lowest hash in each ``min_words`` window (winnowing).

    Identical windows select the same n-gram, so every duplicate window contains a duplicate anchor.
    """
    gram_width = (min_words + 1) // 2
    grams_per_window = min_words - gram_width + 1
    gram_hashes = (
        words.gram_hashes(gram_width) if len(words) >= min_words else words.hashes[:0]
    )
    window_minima = _sliding_reduce(np.minimum, gram_hashes, grams_per_window)
    window_minima = window_minima * (
        words.owners[: len(window_minima)] == words.owners[min_words - 1 :]
    )
    max_window_minima = _sliding_reduce(
        np.maximum, np.pad(window_minima, grams_per_window - 1), grams_per_window
    )
    positions = np.flatnonzero(gram_hashes == max_window_minima[: len(gram_hashes)])
    return positions, gram_hashes[positions]


def _estimate_key_count(docs: DataFrame, rules: DedupRules) -> float:
    """Estimate the number of band and anchor keys, assuming one stanza for every two lines."""
    line_count = F.regexp_count(F.col("text").cast("string"), F.lit("\n")) + 1
    n_bytes, n_lines = docs.agg(
        F.sum(F.octet_length("text")), F.sum(line_count)
    ).first()
    n_words = (n_bytes or 0) / _BYTES_PER_WORD
    n_paragraphs = 1.5 * min(n_lines or 0, n_words / rules.width)
    return n_paragraphs * rules.banding()[0] + 4 * n_words / rules.min_words


def _find_candidate_docs(docs: DataFrame, rules: DedupRules) -> DataFrame:
    """Return the documents that contain a duplicate band key or anchor.

    ``collisions`` holds the index of each paragraph with a duplicate band key, and ``-1 - index``
    for each block of words in which a duplicate anchor starts.
    """
    n_bands, rows_per_band = rules.banding()

    def extract_keys(texts: list[bytes], _: pa.RecordBatch) -> KeyBatch:
        words = WordBatch(texts)
        starts, sizes = _find_paragraphs(words, rules)
        gram_hashes = words.gram_hashes(rules.width)
        n_grams = sizes - rules.width + 1
        band_keys = _band_keys(gram_hashes, starts, n_grams, n_bands, rows_per_band)
        # Sets this small only meet the threshold when identical, so a single band is enough.
        bands_needed = np.where(
            100 * n_grams < rules.percent * (n_grams + 1), 1, n_bands
        )
        band_keys = band_keys[np.arange(n_bands) < bands_needed[:, None]]
        text_indices = words.owners[starts]
        paragraph_indices = np.arange(len(text_indices)) - text_indices.searchsorted(
            text_indices
        )
        text_indices = np.repeat(text_indices, bands_needed)
        paragraph_indices = np.repeat(paragraph_indices, bands_needed)
        anchor_positions, anchor_hashes = _select_anchors(words, rules.min_words)
        block_indices = (
            anchor_positions - words.bounds[words.owners[anchor_positions]]
        ) // _BLOCK_WORDS
        return KeyBatch(
            np.concatenate([text_indices, words.owners[anchor_positions]]),
            np.concatenate([paragraph_indices, -1 - block_indices]),
            np.concatenate([band_keys, anchor_hashes]),
        )

    n_keys = _estimate_key_count(docs, rules)
    collisions = F.array_union("firsts", "laters").alias("collisions")
    doc_collisions = find_duplicate_keys(docs, extract_keys, n_keys).select(
        "doc_id", collisions
    )
    return annotated(docs, materialize(doc_collisions, "collisions"))


def _extract_candidate_paragraphs(
    texts: list[bytes], rows: pa.RecordBatch, rules: DedupRules
) -> list:
    """Return the ``_PARAGRAPHS_SCHEMA`` columns for paragraphs that collide in at least one band."""
    words = WordBatch(texts)
    starts, sizes = _find_paragraphs(words, rules)
    collisions = rows["collisions"]
    collision_indices = collisions.flatten().to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), collisions.value_lengths())[
        collision_indices >= 0
    ]
    candidate_indices = (
        words.owners[starts].searchsorted(text_indices)
        + collision_indices[collision_indices >= 0]
    )
    starts, sizes = starts[candidate_indices], sizes[candidate_indices]

    gram_hashes = words.gram_hashes(rules.width)
    n_grams = sizes - rules.width + 1
    shingle_sets = [
        sorted_unique(gram_hashes[start : start + n]).view(np.int64)
        for start, n in zip(starts, n_grams)
    ]
    return [
        rows["doc_id"].take(text_indices),
        starts - words.bounds[text_indices],
        sizes,
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        shingle_sets,
    ]


def _compute_signatures(
    batches: Batches, rules: DedupRules
) -> Iterator[pa.RecordBatch]:
    """Yield ``_SIGNATURES_SCHEMA`` batches for distinct paragraphs.

    Band keys and sketches derive from the shingles and are larger than them for short lines. Computing
    them after exact deduplication avoids storing and shuffling them with every copy.
    """
    n_bands, rows_per_band = rules.banding()
    for batch in batches:
        shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
        sizes = batch["shingles"].value_lengths().to_numpy()
        starts = sizes_to_offsets(sizes)[:-1]
        band_keys = (
            _band_keys(shingles, starts, sizes, n_bands, rows_per_band)
            .ravel()
            .view(np.int64)
        )
        sketches = np.concatenate(
            [
                parity_sketch(shingle_set)
                for shingle_set in np.split(shingles, starts[1:])
            ]
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "copies": batch["copies"],
                "size": sizes,
                "bands": list_column(band_keys, np.full(len(batch), n_bands)),
                "sketch": list_column(sketches, np.full(len(batch), SKETCH_WORDS)),
            }
        )


def _postings(distinct_paragraphs: DataFrame, rules: DedupRules) -> DataFrame:
    """Build postings for bands shared by distinct paragraphs; most collide only with exact duplicates."""
    shingle_sets = distinct_paragraphs.select("id", "copies", "shingles")
    signatures = shingle_sets.mapInArrow(
        partial(_compute_signatures, rules=rules), _SIGNATURES_SCHEMA
    )
    signatures = materialize(signatures, "signatures")
    band_keys = signatures.selectExpr("explode(bands) AS key", "id")
    shared_keys = band_keys.groupBy("key").count().filter("count > 1").select("key")
    keys_by_id = (
        salted_join(band_keys, shared_keys, ["key"])
        .groupBy("id")
        .agg(F.expr("collect_list(key) keys"))
    )
    # The paragraph with the most shared bands, then the most copies, is most likely the original.
    traits_expr = """
        struct(struct(-size(keys) AS bands, -copies AS copies) AS rank, size,
               size AS reach, size AS sketched, sketch) AS traits
    """
    with_traits = materialize(
        signatures.join(keys_by_id, "id").selectExpr("keys", "id", traits_expr), "bands"
    )
    return with_traits.selectExpr("explode(keys) AS key", "id", "traits")


def _find_duplicate_paragraphs(
    candidate_docs: DataFrame, rules: DedupRules
) -> DataFrame:
    """Return the first and later paragraphs of each component as [start, end) word spans.

    A stanza can be similar to one of its own lines, which is not a duplicate. A paragraph therefore
    counts as a later occurrence only if another in its component ends before it starts.
    """
    candidates = map_slices(
        candidate_docs,
        partial(_extract_candidate_paragraphs, rules=rules),
        _PARAGRAPHS_SCHEMA,
        ["collisions"],
    )
    # Shingles are larger than the source text, so store them only once per distinct paragraph.
    occurrences = materialize(candidates.drop("shingles"), "paragraphs")
    distinct_paragraphs = candidates.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.expr("min(struct(doc_id, first_word + n_words AS word)) AS first_end"),
        F.expr("max(struct(doc_id, first_word AS word)) AS last_start"),
        F.any_value("shingles").alias("shingles"),
    )
    distinct_paragraphs = materialize(
        distinct_paragraphs.withColumn("id", F.monotonically_increasing_id()),
        "distinct",
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        paired_paragraphs = KeyFilter(
            pairs.selectExpr("explode(array(left, right)) AS id")
        ).keep(distinct_paragraphs)
        pair_shingles = linking.both_sides(
            pairs, paired_paragraphs.selectExpr("id", "shingles AS payload")
        )
        overlap = F.size(F.array_intersect("left_payload", "right_payload"))
        sizes = F.size("left_payload"), F.size("right_payload")
        meets_threshold = linking.is_similar(overlap, *sizes, rules.percent)
        return pair_shingles.filter(meets_threshold).select("left", "right")

    components = linking.similar_components(
        _postings(distinct_paragraphs, rules), rules.percent, verify_pairs
    )
    assignments = distinct_paragraphs.join(components, "id", "left").selectExpr(
        "fingerprint", "first_end", "last_start", "coalesce(component, id) AS component"
    )
    assignments = materialize(assignments, "paragraph-components")
    component_bounds = assignments.groupBy("component").agg(
        F.min("first_end").alias("first_end"), F.max("last_start").alias("last_start")
    )
    component_bounds = component_bounds.filter("last_start >= first_end").select(
        "component", "first_end"
    )
    component_bounds = salted_join(
        assignments.select("fingerprint", "component"), component_bounds, ["component"]
    )

    is_later_expr = "struct(doc_id, first_word AS word) >= first_end"
    span_expr = "array(first_word, first_word + n_words)"
    return salted_join(occurrences, component_bounds, ["fingerprint"]).selectExpr(
        "doc_id",
        f"if({is_later_expr}, NULL, {span_expr}) AS first_spans",
        f"if({is_later_expr}, {span_expr}, NULL) AS later_spans",
    )


def _find_duplicate_passages(candidate_docs: DataFrame, rules: DedupRules) -> DataFrame:
    """Return the start offsets of all windows of ``min_words`` words that have an exact duplicate.

    A duplicate window must contain a duplicate anchor, so all other windows are skipped.
    """

    def extract_keys(texts: list[bytes], rows: pa.RecordBatch) -> KeyBatch:
        words = WordBatch(texts)
        anchor_block_mask = _mask_runs(words, rows["blocks"], _BLOCK_WORDS)
        starts, hashes = words.windows(rules.min_words)
        is_candidate = _sliding_reduce(
            np.maximum, anchor_block_mask, rules.min_words // 2 + 1
        )[starts]
        starts, text_indices = starts[is_candidate], words.owners[starts[is_candidate]]
        return KeyBatch(
            text_indices, starts - words.bounds[text_indices], hashes[is_candidate]
        )

    block_starts_expr = (
        f"transform(filter(collisions, it -> it < 0), it -> (-1 - it) * {_BLOCK_WORDS})"
    )
    anchor_docs = candidate_docs.filter("array_min(collisions) < 0").withColumn(
        "blocks", F.expr(block_starts_expr)
    )
    n_blocks = anchor_docs.agg(F.sum(F.size("blocks"))).first()[0] or 0
    n_keys = n_blocks * (_BLOCK_WORDS + rules.min_words // 2)
    return find_duplicate_keys(anchor_docs, extract_keys, n_keys, ["blocks"])


def _group_by_document(duplicate_spans: DataFrame, width: int) -> DataFrame:
    """Collect paragraph spans and window offsets per document, pruning windows covered by others."""
    offset_cols = ("firsts", "laters")
    prune_template = "filter({0}, (it, k) -> it % {1} = 0 OR NOT get({0}, k + 1) - get({0}, k - 1) <=> 2)"
    offset_aggs = (
        F.expr(f"flatten(collect_list({prune_template.format(name, width)})) AS {name}")
        for name in offset_cols
    )
    span_aggs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("first_spans", "later_spans")
    )
    return (
        duplicate_spans.withColumns({name: F.sort_array(name) for name in offset_cols})
        .groupBy("doc_id")
        .agg(*offset_aggs, *span_aggs)
    )


def _mask_runs(words: WordBatch, offsets: pa.ListArray, width: int) -> np.ndarray:
    """Return a word mask covering runs of ``width`` words, given their start offsets in each text."""
    starts = (
        np.repeat(words.bounds[:-1], offsets.value_lengths())
        + offsets.flatten().to_numpy()
    )
    start_mask = np.zeros(len(words) + width - 1, bool)
    start_mask[starts + width - 1] = True
    return _sliding_reduce(np.maximum, start_mask, width)


def _mask_paragraphs(
    words: WordBatch, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word mask covering the given paragraphs, and the count of non-nested ones per text.

    ``spans`` holds a flat list of alternating start and end word offsets for each text.
    """
    span_bounds = (
        np.repeat(words.bounds[:-1], spans.value_lengths()) + spans.flatten().to_numpy()
    )
    max_end = np.zeros(len(words), np.int64)
    np.maximum.at(max_end, span_bounds[0::2], span_bounds[1::2])
    max_end = np.maximum.accumulate(max_end)
    return max_end > np.arange(len(words)), words.per_text(
        np.diff(max_end, prepend=0) > 0
    )


def _remove_spans(texts: list[bytes], rows: pa.RecordBatch, width: int) -> list:
    """Remove each text's duplicate paragraphs and passages and return the ``_RESULT_SCHEMA`` columns."""
    words = WordBatch(texts, fold_case=False)
    later_paragraph_mask, n_paragraphs = _mask_paragraphs(words, rows["later_spans"])
    removed_mask = later_paragraph_mask | _mask_runs(words, rows["laters"], width)
    first_occurrence_mask = _mask_paragraphs(words, rows["first_spans"])[
        0
    ] | _mask_runs(words, rows["firsts"], width)
    starts = np.flatnonzero(run_starts(removed_mask) | run_starts(words.owners))
    ends = np.append(starts[1:], len(words))
    removed_spans = [[] for _ in texts]
    chunks_by_text = [[] for _ in texts]
    cursors = words.text_starts[:-1].copy()
    for first_word, end in zip(
        starts[removed_mask[starts]], ends[removed_mask[starts]]
    ):
        text_index = words.owners[first_word]
        removed_spans[text_index].append(
            (first_word - words.bounds[text_index], end - first_word)
        )
        chunks_by_text[text_index].append(
            words.joined[cursors[text_index] : words.starts[first_word]]
        )
        cursors[text_index] = words.ends[end - 1]
    for chunks, start, end in zip(chunks_by_text, cursors, words.text_starts[1:] - 1):
        chunks.append(words.joined[start:end])
    return [
        rows["doc_id"],
        words.per_text(removed_mask | first_occurrence_mask),
        words.per_text(removed_mask),
        n_paragraphs,
        removed_spans,
        [b"".join(chunks).decode(errors="replace") for chunks in chunks_by_text],
    ]
