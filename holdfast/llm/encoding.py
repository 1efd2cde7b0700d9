"""Encode batches of texts as token ids within a task, using a ``tokenizers`` vocabulary."""

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from holdfast.llm.words import WordBatch, sizes_to_offsets, concat_ranges

CACHED_WORDS = 2**21
CACHED_IDS = 2**24

_TEXTS_PER_CALL = 4_096
_PROBE_TEXT = " It's  3.14,\tisn't it?\r\nÉcole\v«très» \fchère\n\nof the 東京 é "


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's token ids do not depend on its context. The ids
    of recent words are then cached in fixed-size tables keyed by a 64-bit word hash, and only cache
    misses are tokenized. Any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        self.by_word = np.array_equal(
            self._tokenize([probe])[0], self._tokenize(probe.split())[0]
        )
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            return self._tokenize(texts)
        if self._used > CACHED_IDS:
            self._forget()
        words = WordBatch(texts, fold_case=False)
        slots = (words.hashes % np.uint64(CACHED_WORDS)).astype(np.intp)
        spans = self._spans[slots]
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        _, first_idx, inverse_idx = np.unique(words.hashes[misses], True, True)
        new_idx = misses[first_idx]
        spans[misses] = self._learn([words[i] for i in new_idx.tolist()])[inverse_idx]
        new_idx = new_idx[np.unique(slots[new_idx], return_index=True)[1]]
        self._hashes[slots[new_idx]], self._spans[slots[new_idx]] = (
            words.hashes[new_idx],
            spans[new_idx],
        )
        offsets, sizes = spans >> 32, spans & 0xFFFFFFFF
        return self._pool[concat_ranges(offsets, sizes)], words.per_text(sizes)

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode_batch = self._tokenizer.encode_batch_fast
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            ids += [
                encoded.ids for encoded in encode_batch(batch, add_special_tokens=False)
            ]
        sizes = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), self._dtype, sizes.sum()), sizes

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Tokenize ``words`` into the pool and return packed spans (32-bit offset, 32-bit size)."""
        ids, sizes = self._tokenize(words)
        offsets = self._used + sizes_to_offsets(sizes)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1] + offsets[-1] // 4)
        self._pool[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return offsets[:-1] << 32 | sizes

    def _forget(self) -> None:
        self._hashes = np.zeros(CACHED_WORDS, np.uint64)
        self._spans = np.zeros(CACHED_WORDS, np.int64)
        self._pool, self._used = np.zeros(0, self._dtype), 0
