"""Vectorised tokenisation and n-gram hashing of text batches, using NumPy within a single task."""

import re
from collections.abc import Sequence

import numpy as np
import xxhash


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of the bytes allowed in a word. Both classes include all non-ASCII characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONGEST_LANE_HASH = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(first * _GOLDEN_RATIO + second)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


class WordBatch:
    """A tokenised batch of UTF-8 texts, with words indexed consecutively across the batch.

    Attributes:
        starts, ends: Byte offsets of each word in ``joined``, the space-delimited text buffer.
        text_starts: Start offset of each text in ``joined``.
        bounds: Text ``i`` contains the words ``bounds[i]`` to ``bounds[i + 1] - 1``.
        counts: Word count of each text.
        owners: Index of the text containing each word.
        hashes: A 64-bit hash of each word, stable across batches and machines.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        byte_class: bytes = NON_SPACE,
        fold_case: bool = True,
    ):
        """Split texts into runs of ``byte_class`` bytes; ``fold_case`` lower-cases ASCII only."""
        joined = b" ".join([b"", *texts, b" " * 8])
        self.joined = joined.lower() if fold_case else joined
        is_word_byte = np.frombuffer(self.joined.translate(byte_class), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self.hash_spans(self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: int) -> bytes:
        return self.joined[self.starts[index] : self.ends[index]]

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash byte spans of ``joined`` in eight-byte lanes, vectorised across spans."""
        lanes = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        hashes = combine_hashes(
            sizes.astype(np.uint64), lanes[starts] & _LANE_MASKS[sizes.clip(max=8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONGEST_LANE_HASH, 8):
            remaining_bytes = sizes[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[remaining_bytes.clip(max=8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], lane)
            pending = pending[remaining_bytes > 8]
        for span in pending:
            span_bytes = self.joined[starts[span] : starts[span] + sizes[span]]
            hashes[span] = xxhash.xxh3_64_intdigest(span_bytes)
        return hashes

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_width += step
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word n-gram within one text."""
        hashes = self.gram_hashes(width)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in n-grams that occur more than once in the same text."""
        ngram_starts, hashes = self.windows(width)
        keys = combine_hashes(self.owners[ngram_starts].astype(np.uint64), hashes)
        order = np.argsort(keys)
        is_duplicate = ~run_starts(keys[order])
        duplicate_starts = ngram_starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
        mask = np.zeros(len(self), bool)
        for offset in range(width):
            mask[duplicate_starts + offset] = True
        return mask
