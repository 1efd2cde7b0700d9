"""Elias-Fano encoding of sorted integers, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
stored verbatim. The high bits of value ``i`` equal the position of the ``i``-th set bit in a bit
vector, minus ``i``. The position of every 256th set bit is stored in 32 bits to speed up lookups.
"""

import struct

import numpy as np

SELECT_STEP = 256
MAX_VALUES = 2**30

_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count > MAX_VALUES or np.any(values[1:] < values[:-1]):
        raise ValueError(
            f"the values must not descend, and there may be {MAX_VALUES:,} at most"
        )
    if not count:
        return struct.pack(_HEADER, 0, 0)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
    bit_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    upper = np.zeros(bit_positions[-1] + 1, bool)
    upper[bit_positions] = True
    value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
    lower = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (lower, upper))
    samples = bit_positions[::SELECT_STEP].astype("<u4").tobytes()
    return b"".join([struct.pack(_HEADER, count, low_bits), samples, *packed])


class EliasFano:
    """Random-access view of an encoded sequence that decodes values on demand."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = struct.unpack_from(_HEADER, encoded)
        header_size = struct.calcsize(_HEADER)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // SELECT_STEP), header_size
        )
        bits = np.frombuffer(encoded, np.uint8)[header_size + self._samples.nbytes :]
        self._lower, self._upper = np.split(
            bits, [-(-self._count * self._low_bits // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values in the index range ``[start, end)``."""
        end = min(end, self._count)
        if start >= end:
            return np.zeros(0, np.uint64)
        width = self._low_bits
        high = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        low = _bits(self._lower, start * width, end * width).reshape(end - start, width)
        weights = np.uint64(1) << np.arange(width, dtype=np.uint64)
        return (high << np.uint64(width)) | (low @ weights)

    def _select(self, start: int, end: int) -> np.ndarray:
        """Locate set bits ``start`` to ``end - 1``, scanning only between the enclosing samples."""
        block, offset = divmod(start, SELECT_STEP)
        end_block = (end - 1) // SELECT_STEP + 1
        start_bit = int(self._samples[block])
        stop_bit = (
            int(self._samples[end_block])
            if end_block < len(self._samples)
            else 8 * len(self._upper)
        )
        bit_positions = start_bit + np.flatnonzero(
            _bits(self._upper, start_bit, stop_bit)
        )
        return bit_positions[offset : offset + end - start]


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
