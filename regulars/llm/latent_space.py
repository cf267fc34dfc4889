"""Latent semantic analysis (LSA) of TF-IDF passages using a distributed randomised SVD.

Texts are split into blocks of `BLOCK_WORDS` words, and a passage is two adjacent blocks. Passages
are stored as zero-padded matrices of word hashes. The SVD uses the subspace iteration of Halko,
Martinsson and Tropp, "Finding structure with randomness" (2011): each task multiplies its passages
by a tall-skinny matrix, and only tall-skinny matrices are collected to the driver. The full corpus
is added in a single final pass, using the Nystrom method from section 5.4 of that paper.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regulars.llm.batches import Batches, sum_over_tasks, iter_text_chunks
from regulars.llm.terms import TermHasher, HashedWords, hash_to_bucket

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
BUCKET_BITS = 20
_OVERSAMPLING = 16
_POWER_ITERATIONS = 3
_ROWS_PER_CHUNK = 256


class Blocks(NamedTuple):
    """Word hashes with one row per block, and the starting row of each text and each passage."""

    hashes: np.ndarray
    text_starts: np.ndarray
    passage_starts: np.ndarray


def split_into_blocks(words: HashedWords, text_count: int) -> Blocks:
    """Split each text into at least two blocks, so every word is in a passage of its own text."""
    word_counts = np.bincount(words.text, minlength=text_count)
    text_starts = np.concatenate(
        [[0], np.cumsum(np.maximum(2, -(-word_counts // BLOCK_WORDS)))]
    )
    offsets = text_starts[:-1] * BLOCK_WORDS - (np.cumsum(word_counts) - word_counts)
    hashes = np.zeros((text_starts[-1], BLOCK_WORDS), np.uint32)
    hashes.put(np.arange(len(words.text)) + offsets[words.text], words.hashes)
    return Blocks(
        hashes, text_starts, np.delete(np.arange(len(hashes)), text_starts[1:] - 1)
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute IDF per term bucket, treating each block of `text` as a document. Padding gets 0."""
    num_buckets = 1 << BUCKET_BITS

    def count_block_frequencies(batches: Batches) -> np.ndarray:
        hasher = TermHasher()
        counts = np.zeros(num_buckets + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            blocks = split_into_blocks(
                hasher.words(chunk["text"].to_pylist()), len(chunk)
            )
            terms = np.sort(hash_to_bucket(blocks.hashes, BUCKET_BITS), axis=1)
            np.add.at(
                counts, terms[np.diff(terms, axis=1, prepend=np.uint32(0)) != 0], 1
            )
            counts[num_buckets] += len(terms)
        return counts

    counts = sum_over_tasks(
        texts.select("text"), count_block_frequencies, (num_buckets + 1,)
    )
    idf = np.log((counts[num_buckets] + 2) / (counts[:num_buckets] + 1)).astype(
        np.float32
    )
    idf[0] = 0
    return idf


def term_slots(terms: np.ndarray) -> np.ndarray:
    """Map each bucket to its slot: its index in `terms`, or `len(terms)` if out of vocabulary."""
    slots = np.full(1 << BUCKET_BITS, len(terms), np.int32)
    slots[terms] = np.arange(len(terms))
    return slots


def randomised_svd(
    passages: DataFrame, terms: np.ndarray, idf: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Return the top right singular vectors of the passage matrix, with one row per term.

    Each passage's `words` form a TF-IDF row with L2 norm `weight`; `terms` selects the columns.
    """
    return sketch(passages, terms, idf, rank, seed).directions(rank)


class Sketch(NamedTuple):
    """An orthonormal `basis` over `terms`, and its `image` under the passages' Gram matrix."""

    terms: np.ndarray
    basis: np.ndarray
    image: np.ndarray

    def directions(self, rank: int) -> np.ndarray:
        """Return the top right singular vectors of the sketched passages, with one row per term."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.basis.T @ self.image)
        significant = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = self.image @ (
            eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
        )
        return np.linalg.svd(factor, full_matrices=False).U[:, :rank].astype(np.float32)


def sketch(
    passages: DataFrame, terms: np.ndarray, idf: np.ndarray, rank: int, seed: int
) -> Sketch:
    """Run the subspace iteration for `randomised_svd`. More passages can be added to the result."""
    sc = passages.sparkSession.sparkContext
    slots = term_slots(terms)
    lookups_bc = sc.broadcast((slots, idf))

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        basis_bc = sc.broadcast(basis.astype(np.float32))

        def multiply_partition(batches: Batches) -> np.ndarray:
            total = np.zeros(basis_bc.value.shape)
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_CHUNK):
                    rows = _tf_idf(
                        batch[start : start + _ROWS_PER_CHUNK],
                        *lookups_bc.value,
                        len(total)
                    )
                    total += rows.T @ (rows @ basis_bc.value)
            return total

        product = sum_over_tasks(passages, multiply_partition, basis.shape)
        basis_bc.destroy()
        return product

    sketch_size = min(len(terms), rank + _OVERSAMPLING)
    image = np.random.default_rng(seed).standard_normal((len(terms), sketch_size))
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(image).Q
        image = multiply_by_gram(basis)
    return Sketch(terms, basis, image)


def weighted_vectors(
    basis: np.ndarray, terms: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return IDF-weighted term vectors by slot, plus a zero row for out-of-vocabulary terms."""
    return np.pad(basis * idf[terms, None], ((0, 1), (0, 0))).astype(
        np.float32, order="C"
    )


def corpus_images(
    texts: DataFrame, sketches: Sequence[Sketch], idf: np.ndarray
) -> tuple[int, list[np.ndarray]]:
    """Count all passages and multiply each sketch's basis by their Gram matrix, in one pass."""
    bases = [(sk.terms, weighted_vectors(sk.basis, sk.terms, idf)) for sk in sketches]
    ends = np.cumsum([1, *(vectors.size for _, vectors in bases)]).tolist()
    lookups_bc = texts.sparkSession.sparkContext.broadcast((bases, np.square(idf)))

    def multiply_partition(batches: Batches) -> np.ndarray:
        hasher, (spaces, squared_idf), total = (
            TermHasher(),
            lookups_bc.value,
            np.zeros(ends[-1]),
        )
        slot_maps, (count, *images) = [
            term_slots(terms) for terms, _ in spaces
        ], np.split(total, ends)
        for chunk in iter_text_chunks(batches):
            blocks = split_into_blocks(
                hasher.words(chunk["text"].to_pylist()), len(chunk)
            )
            buckets = hash_to_bucket(blocks.hashes, BUCKET_BITS)
            starts = blocks.passage_starts
            scales = np.zeros((len(buckets) - 1, 1), np.float32)
            passages = np.hstack([buckets[starts], buckets[starts + 1]])
            scales[starts, 0] = 1 / _squared_lengths(passages, squared_idf).clip(1e-18)
            count += len(starts)
            for slot_map, (_, vectors), image in zip(slot_maps, spaces, images):
                _add_image(
                    image.reshape(vectors.shape),
                    slot_map.take(buckets),
                    vectors,
                    scales,
                )
        return total

    total = sum_over_tasks(texts.select("text"), multiply_partition, (ends[-1],))
    lookups_bc.destroy()
    images = [
        image.reshape(vectors.shape)[:-1] * idf[terms, None]
        for (terms, vectors), image in zip(bases, np.split(total, ends)[1:])
    ]
    return int(total[0]), images


def _squared_lengths(buckets: np.ndarray, squared_idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each row of term buckets."""
    sorted_buckets = np.sort(buckets, axis=1).ravel()
    is_run_start = np.diff(sorted_buckets, prepend=sorted_buckets[:1]) != 0
    is_run_start[:: buckets.shape[1]] = True
    starts = np.flatnonzero(is_run_start)
    squares = (
        squared_idf.take(sorted_buckets[starts])
        * np.diff(starts, append=len(sorted_buckets)) ** 2
    )
    return np.bincount(starts // buckets.shape[1], squares)


def _add_image(
    image: np.ndarray, slots: np.ndarray, vectors: np.ndarray, scales: np.ndarray
) -> None:
    """Add each passage's scaled projection to the `image` rows of all its terms, in place."""
    block_vectors = project(slots, vectors)
    passage_vectors = block_vectors[:-1] + block_vectors[1:]
    passage_vectors *= scales
    block_vectors[:-1], block_vectors[-1] = passage_vectors, 0
    block_vectors[1:] += passage_vectors
    in_vocab = np.flatnonzero(slots.ravel() < len(vectors) - 1)
    pairs = np.sort(
        slots.take(in_vocab).astype(np.int64) << 32 | in_vocab // BLOCK_WORDS
    )
    term_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    counts = np.diff(term_starts, append=len(pairs))
    block_indices = pairs & 0xFFFFFFFF
    # Group terms by frequency so each group is a rectangular array that is summed in one step.
    for count in np.unique(counts).tolist():
        starts = term_starts[counts == count]
        occurrences = block_indices[starts + np.arange(count)[:, None]]
        image[pairs[starts] >> 32] += block_vectors.take(occurrences, axis=0).sum(
            axis=0
        )


def project(slots: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of term slots."""
    sums = np.empty((len(slots), term_vectors.shape[1]), np.float32)
    chunk_size = _ROWS_PER_CHUNK // 4
    for start in range(0, len(slots), chunk_size):
        rows = slice(start, start + chunk_size)
        term_vectors.take(slots[rows].T, axis=0).sum(axis=0, out=sums[rows])
    return sums


def _tf_idf(
    passages: pa.RecordBatch, slots: np.ndarray, idf: np.ndarray, num_terms: int
) -> np.ndarray:
    hashes = np.frombuffer(b"".join(passages["words"].to_pylist()), np.uint32)
    buckets = hash_to_bucket(hashes, BUCKET_BITS).reshape(len(passages), PASSAGE_WORDS)
    values = idf[buckets]
    term_freqs = (buckets[:, :, None] == buckets[:, None, :]).sum(axis=2)
    norms = np.sqrt((term_freqs * values * values).sum(axis=1))
    values *= (passages["weight"].to_numpy() / np.maximum(norms, 1e-9))[:, None]
    rows = np.zeros((len(passages), num_terms + 1), np.float32)
    np.add.at(rows, (np.arange(len(rows))[:, None], slots[buckets]), values)
    return rows[:, :num_terms]
