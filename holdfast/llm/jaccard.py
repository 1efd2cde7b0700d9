"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

All n-grams are sorted into a global order, rarest first, which is partitioned into fragments of
equal load. Each document's set is split at the same boundaries. A pair's overlap is counted per
fragment, and the partial counts are summed (Rong et al., 2017, "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics").

Three filters run first, none of which causes false negatives. Identical sets are deduplicated to
one representative. Documents with too many n-grams found in no other document are pruned. Finally,
prefix filtering compares two sets only if their prefixes (their rarest few n-grams) intersect.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import linking
from holdfast.llm.corpus import (
    list_column,
    map_texts,
    deduplicate_by_id,
    with_ids,
    without_ids,
)
from holdfast.llm.linking import parity_sketch
from holdfast.llm.repeats import KeyBatch, find_duplicate_keys
from holdfast.llm.words import WordBatch, sorted_unique
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize

# An n-gram's global sort key has its frequency class in the top byte, followed by its hash.
_HASH_BITS = 56
_CLASSES, _CLASSES_PER_DOUBLING = 128, 3

# The prefilter samples this multiple of the largest unshared n-gram fraction that allows a match.
_SCREEN_MARGIN = 1.7

_ORDERED_SETS_SCHEMA = """
    id long, size int, n_shared int, prefix array<long>, sketch array<long>,
    segments array<array<long>>
"""


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words is treated as a single n-gram.
    """
    words = WordBatch(texts)
    ngrams, sets = words.gram_hashes(width), []
    for start, end in zip(words.bounds, words.bounds[1:]):
        if end - start >= width:
            sets.append(sorted_unique(ngrams[start : end - width + 1]))
        else:
            hashes = (
                [xxhash.xxh3_64_intdigest(words.hashes[start:end])]
                if end > start
                else []
            )
            sets.append(np.array(hashes, np.uint64))
    return sets


class JaccardJoin:
    """Finds documents whose word n-gram sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and n-grams are compared by hash. A
    text with fewer than ``width`` words is treated as a single n-gram. A null or blank text has an
    empty set and never matches. Rows with a null id are dropped and duplicate ids count once, as
    in ``deduplicate_by_id``.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, percent: int = 80, n_fragments: int = 8
    ):
        if width < 1 or n_fragments < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and fragments must be positive, and percent within 1..100"
            )
        self._width, self._percent = width, percent
        self._screened = np.uint64(
            min(_SCREEN_MARGIN * (100 - percent) / 100 * 2**64, 2**64 - 1)
        )
        docs = deduplicate_by_id(docs)
        self._sets = materialize(self._describe(docs), "sets")
        grouped_sets = self._sets.groupBy("fingerprint", "n_shingles", "n_screened")
        self._classes = materialize(
            grouped_sets.agg(F.min("doc_id").alias("doc_id")), "classes"
        )
        self._ordered = materialize(
            self._order(self._screen(docs), n_fragments), "ordered-sets"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` per document.

        ``component_id`` is the lowest id in the connected component, and ``representative`` is the
        lowest id with an identical set. Pairs that are already connected are never compared.
        """
        components = linking.similar_components(
            self._postings(), self._percent, self._verify
        )
        representatives = self._classes.selectExpr("fingerprint", "doc_id AS id").join(
            components, "id", "left"
        )
        return salted_join(self._sets, representatives, ["fingerprint"]).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, coalesce(component, id)) AS component_id",
            "if(n_shingles = 0, doc_id, id) AS representative",
        )

    def links(self) -> DataFrame:
        """Return similar representative pairs: ``left`` < ``right``, ``overlap``, ``similarity``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. To deduplicate,
        use ``components``.
        """
        return linking.similar_pairs(self._postings(), self._percent, self._verify)

    def _describe(self, docs: DataFrame) -> DataFrame:
        width, hash_cutoff = self._width, self._screened

        def summarize_sets(texts: list[bytes]) -> list:
            sets = shingle_sets(texts, width)
            return [
                [len(ngrams) for ngrams in sets],
                [ngrams.searchsorted(hash_cutoff) for ngrams in sets],
                [xxhash.xxh3_128_digest(ngrams) for ngrams in sets],
            ]

        return map_texts(
            docs, summarize_sets, "n_shingles long, n_screened long, fingerprint binary"
        )

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Prefilter to representatives that may have a match, using n-grams below a hash cutoff.

        An n-gram unique to one document cannot contribute to any overlap. The sampled hash range
        is enough to prune most documents; the remaining candidates are counted in full later.
        """
        width, hash_cutoff = self._width, self._screened

        def extract_keys(texts: list[bytes], _: pa.RecordBatch) -> KeyBatch:
            sets = [
                ngrams[ngrams < hash_cutoff] for ngrams in shingle_sets(texts, width)
            ]
            row_indices = np.repeat(
                np.arange(len(sets)), [len(ngrams) for ngrams in sets]
            )
            return KeyBatch(
                row_indices, np.zeros_like(row_indices), np.concatenate(sets)
            )

        n_keys = self._sets.agg(F.sum("n_screened")).first()[0] or 0
        duplicates = find_duplicate_keys(docs, extract_keys, n_keys)
        shared_counts = duplicates.selectExpr(
            "doc_id", "size(firsts) + size(laters) AS n_shared"
        )
        max_overlap = F.expr("n_shingles - n_screened + coalesce(n_shared, 0)")
        candidates = self._classes.filter("n_shingles > 0").join(
            shared_counts, "doc_id", "left"
        )
        candidates = candidates.filter(self._may_link(max_overlap, F.col("n_shingles")))
        return with_ids(docs, candidates)

    def _order(self, docs: DataFrame, n_fragments: int) -> DataFrame:
        """Sort each set's shared n-grams by the global order and build its prefix and segments."""
        width = self._width
        sets = map_texts(
            docs,
            lambda texts: [_to_list_array(shingle_sets(texts, width))],
            "grams array<long>",
        )
        ngrams = materialize(sets, "shingles").selectExpr(
            "doc_id AS id", "size(grams) AS size", "explode(grams) AS gram"
        )
        frequency_class = F.floor(F.log2("count") * _CLASSES_PER_DOUBLING)
        counts = ngrams.groupBy("gram").count().filter("count > 1")
        counts = counts.withColumn(
            "frequency", F.least(frequency_class, F.lit(_CLASSES - 2))
        )
        counts = materialize(counts, "shingle-counts")

        sort_key = F.expr(f"(frequency << {_HASH_BITS}) | (gram >>> {64 - _HASH_BITS})")
        shared_ngrams = (
            salted_join(ngrams, counts.drop("count"), ["gram"])
            .groupBy("id", "size")
            .agg(F.collect_list(sort_key).alias("places"))
            .filter(self._may_link(F.size("places"), F.col("size")))
        )
        split_sets = partial(
            _split_into_segments,
            cuts=_balanced_boundaries(counts, n_fragments),
            percent=self._percent,
        )
        return shared_ngrams.mapInArrow(split_sets, _ORDERED_SETS_SCHEMA)

    def _may_link(self, max_overlap: Column, size: Column) -> Column:
        return linking.is_similar(max_overlap, size, max_overlap, self._percent)

    def _postings(self) -> DataFrame:
        prefixes = self._ordered.selectExpr("*", "posexplode(prefix) AS (place, key)")
        metadata_expr = """
            struct(size - n_shared + place AS rank, size, n_shared - place AS reach,
                   n_shared AS sketched, sketch) AS traits
        """
        return prefixes.selectExpr("key", "id", metadata_expr)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        segments = self._ordered.selectExpr(
            "id", "size", "posexplode(segments) AS (fragment, places)"
        ).selectExpr("id", "fragment", "struct(size, places) AS payload")
        partial_overlaps = linking.both_sides(
            pairs, segments.filter("size(payload.places) > 0"), "fragment"
        ).selectExpr(
            "left",
            "right",
            "left_payload.size AS left_size",
            "right_payload.size AS right_size",
            "size(array_intersect(left_payload.places, right_payload.places)) AS overlap",
        )
        overlap = F.col("overlap")
        left_size = F.col("left_size")
        right_size = F.col("right_size")
        similarity = overlap / (left_size + right_size - overlap)
        return (
            partial_overlaps.groupBy("left", "right", left_size, right_size)
            .agg(F.sum(overlap).alias("overlap"))
            .filter(linking.is_similar(overlap, left_size, right_size, self._percent))
            .select("left", "right", overlap, similarity.alias("similarity"))
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the lowest id in each cluster of near-duplicates, preserving all columns.

    Rows with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    duplicates = (
        JaccardJoin(docs, width, percent).components().filter("doc_id != component_id")
    )
    return without_ids(docs, duplicates)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_column(
        np.concatenate(arrays).view(np.int64), [len(array) for array in arrays]
    )


def _balanced_boundaries(counts: DataFrame, n_fragments: int) -> np.ndarray:
    """Compute sort key boundaries that balance n-gram occurrences across fragments."""
    loads = np.zeros(_CLASSES)
    for frequency_class, load in counts.groupBy("frequency").sum("count").collect():
        loads[frequency_class + 1] = load
    target_loads = loads.sum() * np.arange(1, n_fragments) / n_fragments
    class_boundaries = np.interp(target_loads, loads.cumsum(), np.arange(_CLASSES))
    return (class_boundaries * 2.0**_HASH_BITS).astype(np.int64)


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], cuts: np.ndarray, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [
            np.sort(keys) for keys in batch["places"].to_numpy(zero_copy_only=False)
        ]
        min_overlaps = (percent * batch["size"].to_numpy().astype(np.int64) + 99) // 100
        prefixes = [keys[: len(keys) - n + 1] for keys, n in zip(sets, min_overlaps)]
        segments = [
            segment
            for keys in sets
            for segment in np.split(keys, keys.searchsorted(cuts))
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": batch["size"],
                "n_shared": batch["places"].value_lengths(),
                "prefix": _to_list_array(prefixes),
                "sketch": _to_list_array([parity_sketch(keys) for keys in sets]),
                "segments": list_column(
                    _to_list_array(segments), [len(cuts) + 1] * len(sets)
                ),
            }
        )
