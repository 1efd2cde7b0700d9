"""Text quality filters based on compression ratio.

The compression ratio of prose falls in a narrow range. A lower ratio indicates repetition, and a
higher one indicates noise, such as encoded binary data. Short texts compress less, so the range
depends on length. Fixed-size chunks are also checked, because noise and repetition within one
document can average out.
"""

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import map_texts
from holdfast.llm.words import WordBatch

# Markup and formatting characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"

# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_THREE_BYTE_LEAD_BYTES = bytes(range(0xE0, 0xF0))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class CompressionRules:
    """Thresholds that a document must meet to pass the filter.

    Attributes:
        bands: (bytes, min ratio, max ratio) in ascending size order, where ratio is compressed size
            over raw size. Bounds are interpolated on a log scale and clamped at both ends.
        dense_script_allowance: Added to the max ratio in proportion to the fraction of bytes in
            three-byte characters, such as Chinese, which compress less than alphabetic text.
        max_bad_chunks: Maximum fraction of a document's chunks with an out-of-range ratio.
        max_repeat_percent: Maximum percentage of words in repeated word 3-grams.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.40, 1.10),
        (256, 0.35, 0.90),
        (1_024, 0.28, 0.70),
        (4_096, 0.22, 0.59),
        (16_384, 0.18, 0.55),
        (65_536, 0.15, 0.53),
    )
    dense_script_allowance: float = 0.15
    level: int = 3
    chunk_bytes: int = 1_024
    max_bad_chunks: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max allowed compression ratios for the given text sizes in bytes."""
        knots, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(knots)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def evaluate_compression_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Compute full-text quality metrics and evaluate the rules in one pass, without a shuffle.

    Returns one row per input row, so duplicates and null ids are preserved. Null or empty text has
    zero words and a ratio of 1, and fails as ``too_short``.

    Columns:
        n_words, word_chars: Counts of words (split on ASCII whitespace) and their code points.
        n_symbols: Number of ``SYMBOLS`` characters.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words in word 3-grams that occur more than once in the text.
        base_failed: Whether the text has too few words or too many repeated words.
        kept, reason: Whether the text passed, and the first failed rule (null if none).
        ratio, min_ratio, max_ratio: Full-text compression ratio and the bounds for its length.
        n_chunks, n_repetitive_chunks, n_incompressible_chunks: Total and out-of-range chunk counts.
    """
    metrics = map_texts(
        docs,
        lambda texts: [
            *_compute_text_counts(texts),
            *_compute_compression_ratios(texts, rules),
        ],
        _METRICS_SCHEMA,
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(n_bad_chunks > rules.max_bad_chunks * F.col("n_chunks"), "bad_chunks")
    )
    ratio_index = metrics.columns.index("ratio")
    return metrics.select(
        *metrics.columns[:ratio_index],
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *metrics.columns[ratio_index:],
    )


def duplicate_lines(text: bytes) -> int:
    """Count non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_bytes(byte_set: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _compute_text_counts(texts: list[bytes]) -> list:
    words = WordBatch(texts, fold_case=False)
    return [
        words.counts,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [_count_bytes(SYMBOLS, text) for text in texts],
        [duplicate_lines(text) for text in texts],
        words.per_text(words.in_repeated_window(3)),
    ]


def _compute_compression_ratios(texts: list[bytes], rules: CompressionRules) -> list:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes
    min_chunk_ratio, max_chunk_ratio = map(float, rules.limits(chunk_size))

    def count_chunks(text: bytes, allowance: float) -> tuple[int, int, int]:
        if len(text) < chunk_size:
            return 0, 0, 0
        # Align the last chunk to the end of the text so every byte is in a full-size chunk.
        starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        ratios = [
            len(compress(text[start : start + chunk_size])) / chunk_size
            for start in starts
        ]
        n_incompressible = sum(ratio > max_chunk_ratio + allowance for ratio in ratios)
        return (
            len(ratios),
            sum(ratio < min_chunk_ratio for ratio in ratios),
            n_incompressible,
        )

    sizes = np.maximum([len(text) for text in texts], 1)
    dense_script_bytes = 3 * np.array(
        [_count_bytes(_THREE_BYTE_LEAD_BYTES, text) for text in texts]
    )
    allowances = rules.dense_script_allowance * dense_script_bytes / sizes
    min_ratios, max_ratios = rules.limits(sizes)
    return [
        [len(compress(text)) / len(text) if text else 1.0 for text in texts],
        min_ratios,
        max_ratios + allowances,
        *zip(*map(count_chunks, texts, allowances.tolist())),
    ]
