"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Compute IDF weights over all documents.
2. Fit the latent space with a randomised SVD of the benchmark passages and all document passages.
   The total weight of the documents is capped at that of the benchmark.
3. Compute the cosine similarity of every document passage to all benchmark passages.
4. Add every other passage that could contain a leak, using an exact, unweighted count of shared
   words. The words of a leaked item often have too little weight to give a high similarity.
5. Confirm a candidate if the longest common subsequence (LCS) of words covers most of a window of
   the item, or covers a smaller part and the item's answer appears nearby. A window is one passage
   long and can start at any word; a shorter item is a single window. Without a high similarity the
   match must fit within twice the window length, since scattered common words match by chance.

Documents are never shuffled. The benchmark is searched in blocks with a bounded number of passages,
each with its own latent space, so memory use and recall do not depend on the benchmark's size.
Several blocks share each scan of the documents.

An item too short for a meaningful partial match must match exactly, and the document must also
contain its answer, if it has one. An answer without a question is treated as the item. Items of at
most one word, including the answer, cannot be distinguished from chance matches: their count is
logged as a warning and `skipped_items` lists them.

Matching ignores case and punctuation. Null and empty texts are never flagged. Duplicate items are
all reported; ties go to the smallest item id. Rows with null or duplicate ids are evaluated on
their own text. An empty benchmark flags no documents, and an empty table returns no rows.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product, starmap
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.functions.matrices import apply_in_chunks
from regulars.llm import corpus, latent_space, marks
from regulars.llm.batches import Batches, iter_text_chunks
from regulars.llm.latent_space import BLOCK_WORDS, BUCKET_BITS, PASSAGE_WORDS, Blocks
from regulars.llm.terms import TermHasher, hash_to_bucket
from regulars.session import run_concurrently
from regulars.sources.scratch import materialise

log = logging.getLogger(__name__)

# Slots in each probe's word bitmap. Hash collisions can only overestimate the shared-word count.
_WORD_MARKS = 2_048
_PROBE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.binary(),
        "context": pa.binary(),
        "answer": pa.binary(),
        "words_after": pa.int64(),
        "exact": pa.binary(),
    }
)
_LEAK_SCHEMA = pa.schema(
    {
        "row_key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "word_offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for retrieving and confirming benchmark leaks.

    Each latent space is fitted on at most `passages_per_block` benchmark passages, on average, plus
    all document passages. Overlaps are fractions of a benchmark passage. An item's answer is read
    from `answer_column`, falling back to the item's last `answer_words` words.

    Items shorter than `min_item_words` are matched exactly. Of those, items with fewer than
    `min_exact_words` words in the question and answer combined are skipped and reported.

    Each task holds `blocks_per_pass` latent spaces in memory, of up to about 20 MB each. This
    setting trades memory for passes over the documents and never changes the result.
    """

    rank: int = 128
    passages_per_block: int = 1_024
    blocks_per_pass: int = 8
    min_cosine: float = 0.35
    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.6
    min_item_words: int = 8
    answer_column: str | None = None
    answer_words: int = 4
    seed: int = 42
    min_exact_words: int = 2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the best match per document and leaked item; `benchmark` has `item_id` and `text`.

    Output columns: `row_key`, `item_id`, `overlap`, `answer_found`, `cosine` and the passage's
    `word_offset`.
    """
    rows = corpus.prepare_for_udf(docs).select(
        corpus.row_key().alias("row_key"), corpus.sanitise_text().alias("text")
    )
    all_probes = materialise(_probes(benchmark, settings).distinct(), "probes")
    num_probes, num_skipped = all_probes.agg(
        F.count("words"), F.count_if(F.isnull("words"))
    ).first()
    if num_skipped:
        log.warning(
            "%d benchmark items are too short to search for; see skipped_items",
            num_skipped,
        )
    probes = all_probes.where("words IS NOT NULL")
    num_blocks = math.ceil(num_probes / settings.passages_per_block)
    if not num_blocks:
        return docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    idf = latent_space.compute_idf(rows)
    probe_block = F.pmod(
        F.xxhash64("item_id", "words", "words_after"), F.lit(num_blocks)
    )
    jobs = [
        partial(_sketch_probes, probes.where(probe_block == block), idf, settings)
        for block in range(num_blocks)
    ]
    leak_dfs = []
    for start in range(0, num_blocks, settings.blocks_per_pass):
        sketches = run_concurrently(
            docs.sparkSession, *jobs[start : start + settings.blocks_per_pass]
        )
        spaces = _fit_spaces(
            rows, [sketch for sketch in sketches if sketch], idf, settings
        )
        leak_dfs.append(_search(rows, spaces, idf, settings))
    leaks = reduce(DataFrame.unionByName, leak_dfs)
    if num_blocks == 1:
        return leaks
    best_match = F.max(F.struct(*_LEAK_SCHEMA.names[2:])).alias("best")
    merged = leaks.groupBy("row_key", "item_id").agg(best_match)
    return materialise(merged.select("row_key", "item_id", "best.*"), "leaks")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag and best match columns, if any."""
    match_cols = _LEAK_SCHEMA.names[1:]
    best_match = F.min_by(
        F.struct(*match_cols), F.struct(-F.col("overlap"), "item_id")
    ).alias("best")
    leaks = find_leaks(docs, benchmark, settings).groupBy("row_key").agg(best_match)
    return (
        docs.select(corpus.row_key().alias("row_key"))
        .join(leaks, "row_key", "left")
        .selectExpr("row_key.doc_id", "best IS NOT NULL AS contaminated", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all columns."""
    return marks.drop_flagged(docs, find_leaks(docs, benchmark, settings))


def skipped_items(
    benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the `item_id` of every item that is too short even for an exact match."""
    return (
        _probes(benchmark, settings).where("words IS NULL").select("item_id").distinct()
    )


def common_subsequence(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using one bit per `pattern` element.

    Uses the recurrence from Hyyro, "Bit-parallel LCS-length computation revisited" (2004).
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _probes(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Split benchmark items into probes: windows of up to a passage that overlap by at least half.

    Retrieval uses a probe's `words`. Confirmation uses its `context`, which adds half a block on
    each side so that every window of the item fits in some context. Skipped items have only an id.
    """

    def split_items(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for chunk in iter_text_chunks(batches):
            rows = []
            for item_id, *texts in zip(*chunk.to_pydict().values()):
                words, answer = (hasher.words([text]).hashes for text in texts)
                if not len(words):
                    words, answer = answer, words
                too_short = len(words) + len(answer) < settings.min_exact_words
                if not len(words) or (
                    too_short and len(words) < settings.min_item_words
                ):
                    rows.append({"item_id": item_id})
                else:
                    answer = answer if len(answer) else words[-settings.answer_words :]
                    exact = (
                        words.tobytes()
                        if len(words) < settings.min_item_words
                        else None
                    )
                    item_fields = {
                        "item_id": item_id,
                        "answer": answer.tobytes(),
                        "exact": exact,
                    }
                    rows += (item_fields | window for window in _pieces(words))
            yield pa.RecordBatch.from_pylist(rows, _PROBE_SCHEMA)

    answer = (
        corpus.sanitise_text(settings.answer_column)
        if settings.answer_column
        else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        corpus.sanitise_text().alias("text"),
        answer.alias("answer"),
    )
    return items.mapInArrow(split_items, from_arrow_schema(_PROBE_SCHEMA))


def _pieces(words: np.ndarray) -> Iterator[dict[str, Any]]:
    last_start = max(0, len(words) - PASSAGE_WORDS)
    for start in (*range(0, last_start, BLOCK_WORDS), last_start):
        window = words[start : start + PASSAGE_WORDS]
        stop = start + len(window)
        yield {
            "words": np.pad(window, (0, PASSAGE_WORDS - len(window))).tobytes(),
            "context": words[
                max(0, start - BLOCK_WORDS // 2) : stop + BLOCK_WORDS // 2
            ].tobytes(),
            "words_after": len(words) - stop,
        }


class _ProbeSpace(NamedTuple):
    """A block of probes with their term buckets, distinct terms and one latent vector per term."""

    probes: list[dict[str, Any]]
    buckets: np.ndarray
    terms: np.ndarray
    term_vectors: np.ndarray


class _ProbeSketch(NamedTuple):
    """A block of probes with their term buckets and randomised SVD sketch."""

    probes: list[dict[str, Any]]
    buckets: np.ndarray
    sketch: latent_space.Sketch


class _Passages(NamedTuple):
    """Features shared by all latent spaces: word blocks, term buckets and passage TF-IDF norms."""

    blocks: Blocks
    buckets: np.ndarray
    full_lengths: np.ndarray


def _sketch_probes(
    probes: DataFrame, idf: np.ndarray, settings: LeakSettings
) -> _ProbeSketch | None:
    probe_rows = (
        probes.toArrow()
        .sort_by([(name, "ascending") for name in _PROBE_SCHEMA.names])
        .to_pylist()
    )
    if not probe_rows:
        return None
    hashes = np.frombuffer(b"".join(probe["words"] for probe in probe_rows), np.uint32)
    buckets = hash_to_bucket(hashes, BUCKET_BITS).reshape(-1, PASSAGE_WORDS)
    passages = probes.select("words", F.lit(1.0).alias("weight"))
    sketch = latent_space.sketch(
        passages, np.unique(buckets), idf, settings.rank, settings.seed
    )
    return _ProbeSketch(probe_rows, buckets, sketch)


def _fit_spaces(
    rows: DataFrame,
    sketches: list[_ProbeSketch],
    idf: np.ndarray,
    settings: LeakSettings,
) -> list[_ProbeSpace]:
    """Fit a latent space for each sketched probe block in a single pass over all documents."""
    num_passages, images = latent_space.corpus_images(
        rows, [block.sketch for block in sketches], idf
    )
    spaces = []
    for (probes, buckets, sketch), image in zip(sketches, images):
        weight = min(1.0, len(probes) / max(1, num_passages))
        basis = sketch._replace(image=sketch.image + weight * image).directions(
            settings.rank
        )
        vectors = latent_space.weighted_vectors(basis, sketch.terms, idf)
        spaces.append(_ProbeSpace(probes, buckets, sketch.terms, vectors))
    return spaces


def _search(
    rows: DataFrame, spaces: list[_ProbeSpace], idf: np.ndarray, settings: LeakSettings
) -> DataFrame:
    """Search the documents for several probe blocks in a single pass and materialise the leaks."""
    # Broadcast plain tuples: pickle references classes by name, and executors may lack this package.
    broadcast = rows.sparkSession.sparkContext.broadcast(
        (list(map(tuple, spaces)), np.square(idf))
    )

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher, (space_tuples, squared_idf) = TermHasher(), broadcast.value
        indexes = [
            _ProbeIndex(settings, _ProbeSpace(*fields), squared_idf)
            for fields in space_tuples
        ]
        for chunk in iter_text_chunks(batches):
            words = hasher.words(chunk["text"].to_pylist())
            passages = _compute_passage_norms(
                latent_space.split_into_blocks(words, len(chunk)), squared_idf
            )
            leak_rows = [
                leak | {"row_key": chunk["row_key"][text_idx].as_py()}
                for index in indexes
                for text_idx, leak in index.leaks(passages)
            ]
            yield pa.RecordBatch.from_pylist(leak_rows, _LEAK_SCHEMA)

    leaks = materialise(
        rows.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA)), "leaks"
    )
    broadcast.destroy()
    return leaks


def _compute_passage_norms(blocks: Blocks, squared_idf: np.ndarray) -> _Passages:
    buckets = hash_to_bucket(blocks.hashes, BUCKET_BITS)
    starts = blocks.passage_starts
    squared_norms = squared_idf.take(buckets).sum(axis=1)
    return _Passages(
        blocks, buckets, np.sqrt(squared_norms[starts] + squared_norms[starts + 1])
    )


def _min_shared_words(length: int, settings: LeakSettings) -> int:
    """Return the minimum number of words a leak must share with a context of this length."""
    min_overlap = min(settings.min_overlap, settings.min_overlap_with_answer)
    return math.ceil(min_overlap * min(length, PASSAGE_WORDS) - 1e-9)


def _sliding_windows(words: list[int], length: int) -> Iterator[list[int]]:
    """Yield every window of `length` words, or the whole sequence if it is shorter."""
    return (
        words[start : start + length]
        for start in range(max(1, len(words) - length + 1))
    )


class _WordIndex:
    """Inverted index that counts each probe's context words in a passage and its adjacent blocks.

    The count is an upper bound on the LCS length. A context's most common words are assumed to be
    present, which saves most of the work and can only add candidates.
    """

    def __init__(
        self, contexts: list[np.ndarray], min_shared: list[int], squared_idf: np.ndarray
    ):
        assumed_counts = [2 * count // 3 for count in min_shared]
        rare_terms = []
        for context, num_common in zip(contexts, assumed_counts):
            buckets = hash_to_bucket(context, BUCKET_BITS)
            rare_terms.append(buckets[np.argsort(squared_idf[buckets])[num_common:]])
        terms = np.concatenate(rare_terms)
        self._probes = np.repeat(
            np.arange(len(rare_terms)), list(map(len, rare_terms))
        )[np.argsort(terms)]
        unique_terms, self._counts = np.unique(terms, return_counts=True)
        self._slots, self._ends = latent_space.term_slots(unique_terms), np.cumsum(
            self._counts
        )
        self._needed = np.subtract(min_shared, assumed_counts).astype(np.uint8)

    def enough_shared(self, passages: _Passages) -> np.ndarray:
        """Return a mask of the passage-probe pairs that may share enough words for a leak."""
        slots = self._slots.take(passages.buckets).ravel()
        in_vocab = np.flatnonzero(slots < len(self._counts))
        # A word counts once towards each of four passages; the first starts two blocks earlier.
        shared_counts = np.zeros(
            (len(passages.buckets) + 3, len(self._needed)), np.uint8
        )
        base_pairs = slots[in_vocab].astype(np.int64) << 32 | in_vocab // BLOCK_WORDS
        pairs = np.sort(base_pairs + np.arange(4)[:, None], axis=None)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        terms, rows = pairs >> 32, pairs & 0xFFFFFFFF
        counts = self._counts[terms]
        offsets = np.arange(counts.sum()) + np.repeat(
            self._ends[terms] - np.cumsum(counts), counts
        )
        flat_indices = (
            np.repeat(rows * shared_counts.shape[1], counts) + self._probes[offsets]
        )
        np.add.at(shared_counts.reshape(-1), flat_indices, np.uint8(1))
        return shared_counts[passages.blocks.passage_starts + 2] >= self._needed


class _ProbeIndex:
    """Search index over one block of benchmark passages, stored as unit vectors in latent space."""

    def __init__(
        self, settings: LeakSettings, space: _ProbeSpace, squared_idf: np.ndarray
    ):
        self._settings = settings
        self._probes = space.probes
        self._slots = latent_space.term_slots(space.terms)
        self._term_vectors = space.term_vectors
        vectors = latent_space.project(self._slots[space.buckets], space.term_vectors)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self._directions = np.ascontiguousarray(vectors.T / norms)
        self._share_in_space = norms / np.sqrt(
            squared_idf[space.buckets].sum(axis=1) + 1e-9
        )
        contexts = [
            np.frombuffer(probe["context"], np.uint32) for probe in space.probes
        ]
        min_shared = [_min_shared_words(len(context), settings) for context in contexts]
        self._words = _WordIndex(contexts, min_shared, squared_idf)
        self._fewest = np.where(
            [bool(probe["exact"]) for probe in space.probes], 0, min_shared
        )
        self._in_context = np.zeros((len(contexts), _WORD_MARKS), bool)
        for bitmap, context in zip(self._in_context, contexts):
            bitmap[hash_to_bucket(context, BUCKET_BITS) % _WORD_MARKS] = True

    def leaks(self, passages: _Passages) -> list[tuple[int, dict[str, Any]]]:
        """Return the best confirmed match for each text and benchmark item."""
        blocks = passages.blocks
        best_matches: dict[tuple[int, int], tuple] = {}
        candidates = self._candidates(passages)
        mask = self._may_match(passages, *candidates[:2])
        for start, probe_idx, cosine in zip(
            *(values[mask].tolist() for values in candidates)
        ):
            text_idx = int(np.searchsorted(blocks.text_starts, start, "right")) - 1
            text_start, text_stop = blocks.text_starts[text_idx : text_idx + 2].tolist()
            offset = (start - text_start) * BLOCK_WORDS
            words = blocks.hashes[text_start:text_stop].ravel()
            if confirmed := self._confirm(
                self._probes[probe_idx], words, offset, cosine
            ):
                key = text_idx, self._probes[probe_idx]["item_id"]
                best_matches[key] = max(
                    best_matches.get(key, ()), (*confirmed, cosine, offset)
                )
        names = _LEAK_SCHEMA.names[1:]
        return [
            (idx, dict(zip(names, (item_id, *match))))
            for (idx, item_id), match in best_matches.items()
        ]

    def _candidates(
        self, passages: _Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start block, probe and cosine of pairs that are similar or share enough words.

        A single benchmark word could align an unrelated passage with its item. To prevent this, the
        passage's latent norm is floored at its full norm times the probe's latent-to-full ratio.
        """
        starts = passages.blocks.passage_starts
        min_cosine = self._settings.min_cosine
        block_vectors = latent_space.project(
            self._slots.take(passages.buckets), self._term_vectors
        )
        vectors = block_vectors[starts] + block_vectors[starts + 1]
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        dot_products = vectors @ self._directions
        overlap_mask = self._words.enough_shared(passages)
        hits, probes = np.divmod(
            np.flatnonzero(overlap_mask | (dot_products > min_cosine * norms[:, None])),
            dot_products.shape[1],
        )
        min_norms = passages.full_lengths[hits] * np.minimum(
            self._share_in_space[probes], 1
        )
        cosines = dot_products[hits, probes] / np.maximum(norms[hits], min_norms).clip(
            1e-9
        )
        is_candidate = (cosines > min_cosine) | overlap_mask[hits, probes]
        return starts[hits[is_candidate]], probes[is_candidate], cosines[is_candidate]

    def _may_match(
        self, passages: _Passages, starts: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates with enough nearby words in the probe's context for a leak."""

        def count_shared(pairs: np.ndarray) -> np.ndarray:
            nearby = passages.buckets.take(
                pairs[:, :1] + np.arange(-1, 3), axis=0, mode="clip"
            )
            flat_indices = (
                nearby.reshape(len(pairs), -1) % _WORD_MARKS
                + pairs[:, 1:] * _WORD_MARKS
            )
            return self._in_context.take(flat_indices).sum(axis=1)

        counts = (
            apply_in_chunks(count_shared, np.column_stack([starts, probes]))
            if len(starts)
            else 0
        )
        return counts >= self._fewest[probes]

    def _confirm(
        self, probe: dict[str, Any], words: np.ndarray, offset: int, cosine: float
    ) -> tuple[float, bool] | None:
        """Return `(overlap, answer_found)` if the text around a passage is a leak, else None."""
        settings = self._settings
        context = np.frombuffer(probe["context"], np.uint32).tolist()
        start = max(0, offset - BLOCK_WORDS)
        stop = offset + PASSAGE_WORDS + BLOCK_WORDS
        if exact := probe["exact"]:
            is_exact_match = (
                exact in words[start : stop + probe["words_after"]].tobytes()
            )
            return (
                (1.0, True)
                if is_exact_match and probe["answer"] in words.tobytes()
                else None
            )
        nearby = words[start:stop].tolist()
        if common_subsequence(context, nearby) < _min_shared_words(
            len(context), settings
        ):
            return None
        max_span = len(nearby) if cosine > settings.min_cosine else 2 * len(context)
        pairs = product(
            _sliding_windows(context, PASSAGE_WORDS), _sliding_windows(nearby, max_span)
        )
        overlap = max(starmap(common_subsequence, pairs)) / min(
            len(context), PASSAGE_WORDS
        )
        answer_stop = stop + 2 * (
            probe["words_after"] + len(probe["answer"]) // words.itemsize
        )
        answer_found = probe["answer"] in words[start:answer_stop].tobytes()
        threshold = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        return (overlap, answer_found) if overlap >= threshold else None
