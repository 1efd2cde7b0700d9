"""A quality classifier learned from preferences between documents (Bradley-Terry).

Each document has a strength, which is a sum of learned curves over language-neutral statistics of
its text. The chance that one document is preferred to another is the logistic function of the
difference of their strengths, so fitting is a logistic regression on feature differences. Strengths
have no zero of their own: the bar for keeping a document is a quantile of those of the corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.compression import SYMBOLS, duplicate_lines
from holdfast.llm.corpus import list_column, map_texts
from holdfast.llm.labels import sample_per_class, clean_labels
from holdfast.llm.words import WordBatch, run_starts
from holdfast.operators.ranks import score_at_rank
from holdfast.sources.scratch import materialize
from holdfast.sources.small import create_small_table

MAX_LABELLED = 20_000
MAX_PAIRS = 20_000

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": SYMBOLS,
    "exclamations": b"!?",
    "stops": b".,;:",
    "punctuation": string.punctuation.encode(),
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "words_per_byte",
    "short_words",
    "repeated_words",
    "doubled_words",
    "distinct_words",
    "duplicate_lines",
    "compression_ratio",
)

_RAMPS_PER_FEATURE = 6
_PAIRS_PER_DOCUMENT = 8


def text_features(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and ``features``, the square roots of ``FEATURES``."""
    return map_texts(docs, _features, "features array<double>")


def preferences_from_labels(
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> DataFrame:
    """Up to ``max_pairs`` rows of a ``winner`` with label 1 and a ``loser`` with label 0.

    At most ``max_labelled`` documents take part, each against a few random opponents.
    """
    classes = sample_per_class(labels, max_labelled, seed)
    count = (
        min(max_pairs, _PAIRS_PER_DOCUMENT * max(map(len, classes)))
        if all(classes)
        else 0
    )
    shuffle = np.random.default_rng(seed).permutation
    losers, winners = (shuffle(np.resize(ids, count)).tolist() for ids in classes)
    return create_small_table(
        labels.sparkSession, zip(winners, losers), "winner long, loser long"
    )


@dataclass(frozen=True)
class Ranker:
    """Strength as a weighted sum of ramps. Ramp ``k`` rises from 0 to 1 as its feature goes from
    ``lows[k]`` to ``highs[k]``, so values beyond those seen in training add nothing more.

    Attributes:
        divide: The strength that best tells the winners of the training pairs from their losers.
    """

    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    divide: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        ridge: float = 1e-4,
    ) -> "Ranker":
        """Fit to a sample of at most ``max_pairs`` of the (``winner``, ``loser``) rows.

        Pairs with an unknown or null id are ignored. Without pairs, every strength is 0.
        """
        draw = F.xxhash64("winner", "loser"), "winner", "loser"
        pairs = preferences.select("winner", "loser").orderBy(*draw).take(max_pairs)
        ids = create_small_table(
            features.sparkSession, zip(set().union(*pairs)), "doc_id long"
        )
        known = (
            features.join(F.broadcast(ids), "doc_id")
            .groupBy("doc_id")
            .agg(F.max("features"))
        )
        vectors = dict(known.collect())
        pairs = [
            (vectors[a], vectors[b]) for a, b in pairs if a in vectors and b in vectors
        ]
        if not pairs:
            return cls(*np.zeros((4, 0)), 0.0)

        sides = np.array(pairs).transpose(1, 0, 2)
        levels = np.linspace(0, 1, _RAMPS_PER_FEATURE + 1)
        knots = np.quantile(sides.reshape(-1, len(FEATURES)), levels, axis=0)
        steps, columns = np.nonzero(np.diff(knots, axis=0) > 0)
        lows = knots[steps, columns]
        highs = knots[steps + 1, columns]
        winners, losers = np.clip((sides[:, :, columns] - lows) / (highs - lows), 0, 1)
        weights = _fit_pairwise_logistic(winners - losers, ridge)
        return cls(
            columns,
            lows,
            highs,
            weights,
            _find_decision_boundary(winners @ weights, losers @ weights),
        )

    def strength(self) -> Column:
        """The strength of a row with ``features``, as a built-in expression."""
        ramps = zip(
            *(
                it.tolist()
                for it in (self.features, self.lows, self.highs, self.weights)
            )
        )
        curves: dict[int, list[str]] = {}
        for feature, low, high, weight in ramps:
            rise = f"(least(greatest(features[{feature}], {low!r}D), {high!r}D) - {low!r}D)"
            curves.setdefault(feature, []).append(
                f"{rise} * {weight / (high - low)!r}D"
            )
        return F.expr(
            " + ".join(["0D", *(f"({' + '.join(curve)})" for curve in curves.values())])
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Rank all documents by preferences drawn from ``labels`` (``doc_id``, ``label``), and cut.

    Returns one row per input row, so repeated rows and null ids come back as they are: ``doc_id``,
    ``strength``, and as in ``threshold_by_quantile``, ``score`` and ``kept``. A null text is scored
    as an empty one. Unless both labels occur, nothing is learned and every document is kept.

    Args:
        drop_share: The quantile to cut at. By default, the corpus's estimated share of label 0.
        max_labelled: The most labelled documents to learn from. All else covers every document.
    """
    features = materialize(text_features(docs), "quality-features")
    labels = clean_labels(labels).join(features, "doc_id", "left_semi")
    labels = materialize(labels, "quality-labels")
    ranker = Ranker.fit(features, preferences_from_labels(labels, max_labelled))
    strengths = features.select("doc_id", ranker.strength().alias("strength"))
    strengths = materialize(strengths, "strengths")
    if drop_share is None:
        drop_share = _estimate_low_quality_share(strengths, labels, ranker.divide)
    return threshold_by_quantile(strengths, drop_share)


def threshold_by_quantile(strengths: DataFrame, drop_share: float) -> DataFrame:
    """Add ``kept``, false for the weakest ``drop_share`` of all rows, and ``score``.

    The quantile is exact. Rows that tie at it are all kept, and so is the strongest row. The score
    is the chance of being preferred to a document right at the bar, so it is 0.5 or more if kept.
    """
    if not 0 <= drop_share <= 1:
        raise ValueError("drop_share must be within 0..1")
    ranked = strengths.withColumn("level", F.expr("0.5 + atan(strength) / pi()"))
    level = score_at_rank(
        ranked, "level", lambda count: min(round(drop_share * count), count - 1)
    )
    dropped = F.col("level") < F.lit(level)
    below, above = ranked.agg(
        F.max(F.when(dropped, F.col("strength"))),
        F.min(F.when(~dropped, F.col("strength"))),
    ).first()
    bar = (above or 0.0) if below is None else (below + above) / 2
    scored = strengths.withColumn("score", 1 / (1 + F.exp(bar - F.col("strength"))))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def _estimate_low_quality_share(
    strengths: DataFrame, labels: DataFrame, divide: float
) -> float:
    """The share of the corpus below the divide, less that rule's bias on the labelled documents.

    This difference estimator varies far less than the share of label 0 among the labels alone.
    """
    weak = (F.col("strength") < divide).cast("int")
    shares = strengths.join(labels, "doc_id", "left")
    share, bias = shares.agg(F.avg(weak), F.avg(weak - (1 - F.col("label")))).first()
    return min(max((share or 0.0) - (bias or 0.0), 0.0), 1.0)


def _features(texts: list[bytes]) -> list:
    words = WordBatch(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    n_bytes = np.maximum([len(text) for text in texts], 1)
    n_words = np.maximum(words.counts, 1)
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    own_words = np.split(words.hashes, words.bounds[1:-1])
    shares = [
        *(
            counts[:, list(members)].sum(axis=1) / n_bytes
            for members in _BYTE_CLASSES.values()
        ),
        words.counts / n_bytes,
        words.per_text(words.ends - words.starts <= 3) / n_words,
        words.per_text(words.in_repeated_window(3)) / n_words,
        words.per_text(~(run_starts(words.hashes) | run_starts(words.owners)))
        / n_words,
        [np.count_nonzero(run_starts(np.sort(hashes))) for hashes in own_words]
        / n_words,
        [duplicate_lines(text) for text in texts] / (counts[:, ord("\n")] + 1),
        np.minimum([len(compress(text)) for text in texts] / n_bytes, 1),
    ]
    return [list_column(np.sqrt(shares).T.ravel(), [len(FEATURES)] * len(texts))]


def _fit_pairwise_logistic(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the mean logistic loss of winner-minus-loser rows, plus a ridge penalty."""
    count, width = differences.shape
    weights = np.zeros(width)
    for _ in range(50):
        upsets = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = ridge * weights - upsets @ differences / count
        curvature = differences.T * (upsets * (1 - upsets)) @ differences / count
        step = np.linalg.solve(curvature + ridge * np.eye(width), gradient)
        weights -= step
        if gradient @ step < 1e-12:
            break
    return weights


def _find_decision_boundary(winners: np.ndarray, losers: np.ndarray) -> float:
    """The middle of the gap that leaves the fewest winners below it and losers above it."""
    values = np.unique(np.concatenate([winners, losers]))
    errors = np.sort(winners).searchsorted(values) - np.sort(losers).searchsorted(
        values
    )
    best = int(errors.argmin())
    return float(values[max(best - 1, 0)] + values[best]) / 2
