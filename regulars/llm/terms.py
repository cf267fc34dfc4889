"""Vectorised hashing of words and character n-grams for batches of texts.

Words consist of Unicode letters, marks and digits and are lower-cased; any other character is a
separator. Each Chinese or Japanese character is a separate word. All hashes are polynomial hashes
over code points, so prefix sums give the hash of any substring without looping over words.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import regex

_HASH_BASE = 0x9E3779B1
_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
# The code points from the CJK radicals to the end of the unified ideographs.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)


class HashedWords(NamedTuple):
    """The text index, hash and stem hashes of each word in a batch of texts, in order."""

    text: np.ndarray
    hashes: np.ndarray
    stems: list[np.ndarray]


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 32-bit hashes to `2**bits` buckets."""
    return ((hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER) >> (32 - bits)


class TermHasher:
    """Hashes terms using a cached case-folding table and hash powers. Create one per task."""

    def __init__(self) -> None:
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
        self._folded = np.zeros(len(codes), np.uint32)
        for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            self._folded[run.start() : run.end()] = codes[run.start() : run.end()]
        for uppercase in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
            self._folded[uppercase.start()] = ord(uppercase[0].lower()[0])
        self._powers = self._inverse_powers = np.zeros(0, np.uint32)

    def words(self, texts: list[str], stem_lengths: Sequence[int] = ()) -> HashedWords:
        """Hash every word in `texts`, and its prefix (stem) for each length in `stem_lengths`."""
        codes, text_starts = self._spell(texts, gap=1)
        is_word_char = codes != 0
        same_word = is_word_char[:-1] & is_word_char[1:]
        if codes.max() >= _CJK_CODE_POINTS.start:
            non_cjk = (codes < _CJK_CODE_POINTS.start) | (
                codes >= _CJK_CODE_POINTS.stop
            )
            same_word &= non_cjk[:-1] & non_cjk[1:]
        before_starts = np.flatnonzero(is_word_char[1:] & ~same_word)
        ends = np.flatnonzero(is_word_char[:-1] & ~same_word)
        self._extend_powers(len(codes))
        sums = np.cumsum(codes * self._powers[: len(codes)], dtype=np.uint32)
        base_sums = sums[before_starts]
        inverses = self._inverse_powers[before_starts]
        word_counts = np.diff(np.searchsorted(before_starts, text_starts))
        stems = [
            (sums[np.minimum(ends, before_starts + n)] - base_sums) * inverses
            for n in stem_lengths
        ]
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        return HashedWords(text_indices, (sums[ends] - base_sums) * inverses, stems)

    def ngrams(
        self, texts: list[str], max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and hashes of all character n-grams, for n from 1 to `max_length`."""
        codes, text_starts = self._spell(texts, gap=max_length - 1)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint32), np.diff(text_starts)
        )
        hashes = np.ones(len(text_indices), np.uint32)
        for offset in range(max_length):
            hashes = (hashes + codes[offset : offset + len(text_indices)]) * np.uint32(
                _HASH_BASE
            )
            yield text_indices, hashes

    def _spell(self, texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return case-folded code points with `gap` zeros around each text, and the gap offsets."""
        encoded = (" " * gap).join(["", *texts, ""]).encode("utf-32-le")
        starts = np.cumsum([0, *(len(text) + gap for text in texts)])
        return self._folded.take(np.frombuffer(encoded, "<u4")), starts

    def _extend_powers(self, length: int) -> None:
        if len(self._powers) < length:
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(length, base, np.uint32), dtype=np.uint32)
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 32))
            )
