"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

Each value's offset from the first value is split into low bits, stored verbatim, and high bits,
stored in unary. This takes about `2 + log2(range / count)` bits per value. The position of every
256th set bit in the unary bit vector is also stored, so `select` scans only a short range.

Layout (little-endian): count, first value, low-bit width and unary size in bytes as 64-bit
integers; the sampled positions as 32-bit integers; the low bits; the unary bits.
"""

import struct

import numpy as np

_HEADER = "<QqQQ"
_SAMPLE_EVERY = 256
_SAMPLE_TYPE = np.dtype("<u4")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, np.int64)
    if not len(values) or (values[1:] < values[:-1]).any():
        raise ValueError(
            "Elias-Fano needs at least one value, and none below the one before"
        )
    offsets = (values - values[0]).view(np.uint64)
    width = max(0, (int(offsets[-1]) // len(offsets)).bit_length() - 1)
    low = (offsets[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    positions = (offsets >> width).astype(np.int64) + np.arange(len(offsets))
    unary = np.zeros(positions[-1] + 1, np.uint8)
    unary[positions] = 1
    low_bytes, unary_bytes = (
        np.packbits(bits, bitorder="little") for bits in (low, unary)
    )
    header = struct.pack(_HEADER, len(values), values[0], width, len(unary_bytes))
    return b"".join(
        [
            header,
            positions[::_SAMPLE_EVERY].astype(_SAMPLE_TYPE),
            low_bytes,
            unary_bytes,
        ]
    )


class EliasFano:
    """A zero-copy view of an encoded sequence that spans bytes `offset` to `end` of a buffer."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        header = struct.unpack_from(_HEADER, buffer, offset)
        self.count, self._first, self._width, unary_size = header
        offset += struct.calcsize(_HEADER)
        self._samples = np.frombuffer(
            buffer, _SAMPLE_TYPE, -(-self.count // _SAMPLE_EVERY), offset
        )
        offset += self._samples.nbytes
        self._low = np.frombuffer(
            buffer, np.uint8, -(-self.count * self._width // 8), offset
        )
        self._unary = np.frombuffer(
            buffer, np.uint8, unary_size, offset + len(self._low)
        )
        self.end = offset + len(self._low) + unary_size

    def select(self, index: int) -> int:
        """Return the value at `index`."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        sample_idx, local_rank = divmod(index, _SAMPLE_EVERY)
        start, *next_sample = self._samples[sample_idx : sample_idx + 2].tolist()
        unary = _bits(
            self._unary, start, next_sample[0] if next_sample else 8 * len(self._unary)
        )
        high = start + int(np.flatnonzero(unary)[local_rank]) - index
        low = _bits(self._low, index * self._width, (index + 1) * self._width)
        low_value = int.from_bytes(np.packbits(low, bitorder="little"), "little")
        return self._first + (high << self._width | low_value)


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return bits[start % 8 : start % 8 + stop - start]
