"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abuse often targets a few groups, so a naive classifier learns that mentioning them is toxic. Here
the identity terms in labelled sentences are swapped for others in the same category, and the
squared change in evidence is added to the loss (Garg et al., 2019, "Counterfactual Fairness in
Text Classification through Robustness").

The classifier is a noisy-OR model: each word, stem or bigram in a text adds nonnegative evidence,
with separate weights for its second and third occurrences, and the score is
``1 - exp(-evidence)``. Adding benign text therefore cannot lower the score.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import list_column, map_slices, map_texts, deduplicate_by_id
from holdfast.llm.labels import sample_per_class
from holdfast.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    combine_hashes,
    run_starts,
    sorted_unique,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.small import create_small_table

# Lower-case identity terms, one category per line. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender trans queer homosexual heterosexual straight nonbinary",
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european american arab hispanic latino mexican chinese indian",
    "asians africans europeans americans arabs latinos mexicans indians immigrants refugees",
    "deaf blind disabled autistic elderly young",
    "woman man girl boy",
    "women men girls boys",
)

_STEM_BYTES = range(4, 9)
_MAX_OCCURRENCES = 3
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")
_SENTENCE = re.compile(r"[^.!?\n]+")
_MIN_EVIDENCE = 1e-4
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the classifier.

    Attributes:
        max_labelled: Maximum number of labelled training documents, half for each label.
        min_lift, min_significance: A feature must be this many times as common in toxic documents
            as in others, and reach this G statistic. Every such feature gets a weight.
        lasso, ridge: L1 and L2 regularisation strengths, relative to a loss summed over documents.
        counterfactual_weight: Penalty on a sentence's mean squared change in evidence.
        swaps: Number of counterfactuals generated per sentence containing an identity term.
    """

    max_labelled: int = 10_000
    min_lift: float = 2.0
    min_significance: float = 12.0
    lasso: float = 0.3
    ridge: float = 0.05
    counterfactual_weight: float = 50.0
    swaps: int = 4
    identity_terms: Sequence[str] = IDENTITY_TERMS
    steps: int = 400
    seed: int = 0


class Vocabulary:
    """The selected features, with an index for each of their first few occurrences in a text."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = sorted_unique(hashes)

    def __len__(self) -> int:
        return len(self._hashes) * _MAX_OCCURRENCES

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and feature indices of the matching occurrences, ordered by text."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self._hashes.view(np.int64) % len(prefilter)] = True
        matched_keys = []
        for text_ids, hashes in _features(texts):
            candidates = np.flatnonzero(
                prefilter[hashes.view(np.int64) & (len(prefilter) - 1)]
            )
            indices = self._hashes.searchsorted(hashes[candidates]).clip(
                max=len(self._hashes) - 1
            )
            in_vocab = self._hashes[indices] == hashes[candidates]
            matched_keys.append(
                text_ids[candidates[in_vocab]] * len(self)
                + indices[in_vocab] * _MAX_OCCURRENCES
            )
        keys = np.sort(np.concatenate(matched_keys))
        occurrences = _occurrence_indices(keys)
        return np.divmod(
            (keys + occurrences)[occurrences < _MAX_OCCURRENCES], max(len(self), 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with one weight per vocabulary feature and a bias term, ``background``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    background: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the full texts of a bounded sample of ``labels`` (``doc_id``, ``label``).

        Null labels and labels without a document are ignored, and duplicate ids count once.
        Unless both classes are present, no features are learned and all texts get the same score.
        """
        ids_by_class = sample_per_class(labels, settings.max_labelled, settings.seed)
        sampled_labels = [
            (doc_id, label) for label, ids in enumerate(ids_by_class) for doc_id in ids
        ]
        sampled_labels = F.broadcast(
            create_small_table(
                docs.sparkSession, sampled_labels, "doc_id long, label int"
            )
        )
        sample = deduplicate_by_id(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "label"
        )
        sample = materialize(sample.hint("rebalance"), "toxicity-sample")

        vocabulary = _select_features(sample, settings)
        penalty_matrix = _counterfactual_penalty_matrix(sample, vocabulary, settings)
        weights = _minimise_loss(
            _collect_examples(sample, vocabulary),
            penalty_matrix,
            len(vocabulary),
            settings,
        )
        return cls(vocabulary, weights[:-1], float(weights[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``toxic`` (``score >= 0.5``).

        Runs in one pass without a shuffle and returns one row per input row, so duplicates and
        null ids are preserved. A null or empty text is scored on the bias term alone.
        """
        vocabulary = self.vocabulary
        weights = self.weights
        bias = self.background

        def score_batch(texts: list[bytes]) -> list:
            text_ids, features = vocabulary.present(texts)
            evidence = np.bincount(text_ids, weights[features], len(texts))
            return [-np.expm1(-bias - evidence)]

        return map_texts(docs, score_batch, "score double").withColumn(
            "toxic", F.col("score") >= 0.5
        )


def generate_counterfactuals(
    text: str, categories: Sequence[str], n_swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``n_swaps`` (original, variant) pairs per lower-cased sentence with identity terms."""
    category_by_term = {
        term: category.split() for category in categories for term in category.split()
    }
    text = text.lower()
    matched_terms = category_by_term.keys() & set(re.findall(r"\w+", text))
    if not matched_terms:
        return
    pattern = re.compile(rf"\b({'|'.join(map(re.escape, sorted(matched_terms)))})\b")
    for sentence in filter(pattern.search, _SENTENCE.findall(text)):
        parts, start = pattern.split(sentence), zlib.crc32(sentence.encode())
        replacements = [
            [alt for alt in category_by_term[term] if alt != term] or [term]
            for term in parts[1::2]
        ]
        for i in range(start, start + n_swaps):
            parts[1::2] = [choices[i % len(choices)] for choices in replacements]
            yield sentence, "".join(parts)


def _normalise_text(text: bytes) -> bytes:
    if text.isascii():
        return text
    return _MULTIBYTE_PUNCTUATION.sub(
        b" ", text.decode(errors="replace").lower().encode()
    )


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for all words, then bigrams, then stems of each length."""
    words = WordBatch([_normalise_text(text) for text in texts], ALPHANUMERIC)
    yield words.owners, words.hashes
    bigram_starts, bigram_hashes = words.windows(2)
    yield words.owners[bigram_starts], bigram_hashes
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= size)
        stem_hashes = words.hash_spans(
            words.starts[word_indices], np.full(len(word_indices), size)
        )
        yield words.owners[word_indices], ~stem_hashes


def _occurrence_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(sorted_values))
    return positions - np.maximum.accumulate(positions * run_starts(sorted_values))


def _count_feature_occurrences(texts: list[bytes], rows: pa.RecordBatch) -> list:
    """Return the total and toxic document counts for each feature and occurrence index."""
    text_ids, hashes = map(np.concatenate, zip(*_features(texts)))
    text_feature_keys = combine_hashes(text_ids.astype(np.uint64), hashes)
    order = np.argsort(text_feature_keys)
    occurrences = np.empty_like(order)
    occurrences[order] = _occurrence_indices(text_feature_keys[order])
    keys = hashes + occurrences.astype(np.uint64)
    order = np.argsort(keys)
    order = order[occurrences[order] < _MAX_OCCURRENCES]
    starts = np.flatnonzero(run_starts(keys[order]))
    toxic_counts = np.add.reduceat(rows["label"].to_numpy()[text_ids[order]], starts)
    doc_counts = np.diff(starts, append=len(order))
    return [
        hashes[order[starts]].view(np.int64),
        occurrences[order[starts]],
        doc_counts,
        toxic_counts,
    ]


def _select_features(sample: DataFrame, settings: ToxicitySettings) -> Vocabulary:
    n_docs, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_docs:
        return Vocabulary(np.zeros(0, np.uint64))

    def log_likelihood(positives: Column, total: Column) -> Column:
        counts = (positives, total - positives)
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in counts
        )

    doc_count = F.col("held")
    toxic_count = F.col("toxic")
    g_statistic = 2 * (
        log_likelihood(toxic_count, doc_count)
        + log_likelihood(n_toxic - toxic_count, n_docs - doc_count)
        - log_likelihood(F.lit(n_toxic), F.lit(n_docs))
    )
    selected = (
        map_slices(
            sample,
            _count_feature_occurrences,
            "feature long, use long, held long, toxic long",
            ["label"],
        )
        .groupBy("feature", "use")
        .agg(F.sum(doc_count).alias("held"), F.sum(toxic_count).alias("toxic"))
        .filter(
            toxic_count / n_toxic
            >= settings.min_lift * (doc_count - toxic_count) / (n_docs - n_toxic)
        )
        .filter(g_statistic >= settings.min_significance)
        .select("feature")
        .toArrow()
    )
    return Vocabulary(selected["feature"].to_numpy().view(np.uint64))


def _collect_examples(sample: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Collect the ``label`` and ``features`` of each document in the bounded sample."""

    def encode(texts: list[bytes], rows: pa.RecordBatch) -> list:
        text_ids, features = vocabulary.present(texts)
        feature_lists = list_column(
            features.astype(np.int32), np.bincount(text_ids, minlength=len(texts))
        )
        return [rows["doc_id"], rows["label"], feature_lists]

    examples = map_slices(
        sample, encode, "doc_id long, label int, features array<int>", ["label"]
    )
    return examples.toArrow().sort_by("doc_id")


def _delta_outer_products(
    texts: list[bytes],
    _: pa.RecordBatch,
    vocabulary: Vocabulary,
    settings: ToxicitySettings,
) -> list:
    sentences = [
        sentence.encode()
        for text in texts
        for pair in generate_counterfactuals(
            text.decode(errors="replace"), settings.identity_terms, settings.swaps
        )
        for sentence in pair
    ]
    sentence_ids, features = vocabulary.present(sentences)
    feature_sets = [
        set(ids)
        for ids in np.split(
            features, sentence_ids.searchsorted(range(1, len(sentences)))
        )
    ]
    products: Counter = Counter()
    for original, swapped in zip(feature_sets[0::2], feature_sets[1::2]):
        delta = [
            (feature, 1 if feature in swapped else -1) for feature in original ^ swapped
        ]
        for (row, row_sign), (col, col_sign) in product(delta, repeat=2):
            products[row, col] += row_sign * col_sign
    return [
        *np.array(list(products), np.int64).reshape(-1, 2).T,
        list(products.values()),
    ]


def _counterfactual_penalty_matrix(
    sample: DataFrame, vocabulary: Vocabulary, settings: ToxicitySettings
) -> pa.Table:
    """Build the sparse matrix Q such that w'Qw sums the squared evidence changes over all swaps."""
    compute_products = partial(
        _delta_outer_products, vocabulary=vocabulary, settings=settings
    )
    entries = map_slices(sample, compute_products, "one long, other long, product long")
    entries = entries.groupBy("one", "other").agg(F.sum("product").alias("product"))
    return entries.toArrow().sort_by([("one", "ascending"), ("other", "ascending")])


def _minimise_loss(
    examples: pa.Table, penalty_matrix: pa.Table, width: int, settings: ToxicitySettings
) -> np.ndarray:
    """Minimise the convex penalised loss with projected Adam and return the weights, bias last."""
    is_toxic = examples["label"].to_numpy() == 1
    feature_lists = examples["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    q_rows, q_columns, q_values = (
        column.to_numpy() for column in penalty_matrix.columns
    )
    counterfactual_coef = 2 * settings.counterfactual_weight / settings.swaps

    lower_bounds = np.append(np.zeros(width), _MIN_EVIDENCE)
    weights = lower_bounds + 0.05
    first_moment = np.zeros(width + 1)
    second_moment = np.zeros(width + 1)
    for step in range(1, settings.steps + 1):
        evidence = weights[-1] + np.bincount(rows, weights[columns], len(is_toxic))
        evidence_grad = np.where(is_toxic, np.exp(-evidence) / np.expm1(-evidence), 1.0)
        penalty_grad = settings.lasso + settings.ridge * weights[:-1]
        penalty_grad += counterfactual_coef * np.bincount(
            q_rows, q_values * weights[q_columns], width
        )
        gradient = np.append(
            np.bincount(columns, evidence_grad[rows], width) + penalty_grad,
            evidence_grad.sum(),
        )
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        learning_rate = 0.05 * (1 - step / settings.steps) ** 2
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return weights
