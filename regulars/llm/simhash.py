"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into `max_distance + 3` blocks. Two fingerprints within Hamming distance
`max_distance` match on at least three blocks, so they share a bucket keyed by one of the block
triples (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Oversized
buckets are split again by the same principle, on the bits that vary within the bucket. No matching
pair is missed and no bucket exceeds a fixed size.

Identical fingerprints are deduplicated, and each task emits only a spanning forest of the edges it
verifies, so nothing grows quadratically with group size.

Null texts and texts without words have fingerprint zero and are matched like any other. Rows with
null or duplicate ids are grouped by text as usual. Empty input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm import corpus, marks
from regulars.llm.batches import Batches, slice_by_size
from regulars.operators.components import connected_components, label_in_memory
from regulars.operators.joins import join_dimension
from regulars.sources.scratch import materialise

BITS = 64
HASH_SEED = 42
_BLOCKS_PER_KEY = 3
_VOTES_PER_CHUNK = 1 << 15
_PAIRS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. `bucket_limit` affects how work is partitioned, never the result."""

    shingle_words: int = 3
    max_distance: int = 3
    bucket_limit: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.bucket_limit:
            raise ValueError(
                "need shingle_words >= 1 and 1 <= 2**max_distance <= bucket_limit"
            )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the signed 64-bit SimHash of a text's word shingles, lower-casing only A-Z.

    Words are split on ASCII whitespace. A text shorter than `shingle_words` is a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(F.coalesce(text, F.lit("")).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `group_size` for each row.

    `component_id` is the smallest id in the row's connected component of similar fingerprints.
    """
    return _assign_components(docs, settings).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def drop_near_copies(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Preserves all columns."""
    members = _assign_components(docs, settings).filter("group_size > 1")
    members = materialise(
        members.select("row_key", "component", "component_id"), "members"
    )
    min_id_rows = members.filter("row_key.doc_id <=> component_id")
    survivors = min_id_rows.groupBy("component").agg(F.min("row_key").alias("row_key"))
    return marks.drop_duplicate_documents(docs, members, survivors)


def build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges `a`, `b` that connect distinct fingerprints as all similar pairs would."""
    buckets = (
        _build_bounded_buckets(fingerprints, settings)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )

    def verify_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for span in slice_by_size(sizes * sizes, _PAIRS_PER_CHUNK):
                members = batch["members"][span].flatten().to_numpy()
                pairs = _find_close_pairs(members, sizes[span], settings.max_distance)
                nodes, labels = label_in_memory(pairs)
                yield pa.record_batch({"a": labels, "b": nodes}).filter(nodes != labels)

    return buckets.select("members").mapInArrow(verify_candidates, "a bigint, b bigint")


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), settings.shingle_words).alias(
        "fingerprint"
    )
    rows = corpus.prepare_for_udf(docs).select(
        corpus.row_key().alias("row_key"), fingerprint_col
    )
    rows = materialise(rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(
        F.min("row_key.doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialise(distinct, "distinct")
    labels = connected_components(
        build_similarity_edges(distinct.select("fingerprint"), settings)
    )
    duplicates = materialise(
        distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", F.coalesce("component", "fingerprint")),
        "shared",
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    groups = join_dimension(
        duplicates, component_stats, "component", spread_by="fingerprint"
    )
    groups = materialise(groups.drop("first_id", "copies"), "groups")
    return join_dimension(rows, groups, "fingerprint", spread_by="row_key").withColumns(
        {
            "component_id": F.coalesce("component_id", "row_key.doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return `bucket`, `fingerprint` rows such that every similar pair shares a bucket."""
    masks = F.lit(_key_masks(settings.max_distance)).cast("array<bigint>")
    entries = _assign_buckets(fingerprints.withColumn("masks", masks))
    bounded_parts = []
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    while True:
        oversized = materialise(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > settings.bucket_limit)
            .select("bucket", _split_masks(settings.max_distance + 1).alias("masks")),
            "crowded",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_parts, entries)
        bounded_parts.append(entries.join(oversized, "bucket", "left_anti"))
        entries = materialise(
            _assign_buckets(entries.join(oversized, "bucket")).distinct(), "split"
        )


def _assign_buckets(with_masks: DataFrame) -> DataFrame:
    """Assign one bucket per mask. Hash collisions add comparisons but do not change the matches."""
    return with_masks.selectExpr("fingerprint", "explode(masks) AS mask").selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _key_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(i, BITS, num_blocks)) for i in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, _BLOCKS_PER_KEY)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_masks(num_blocks: int) -> Column:
    """Build masks that each cover a bucket's constant bits and one block of its `varying` bits."""
    return F.expr(f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
                filter(filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1),
                       (bit, nth) -> nth % {num_blocks} = block),
                ~varying, (mask, bit) -> mask | shiftleft(1L, bit)))""")


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Self-join each contiguous bucket in `members`, keeping pairs within the Hamming distance."""
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        pairs.append(np.column_stack([members[matches], members[matches + offset]]))
    return np.concatenate(pairs)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_CHUNK):
        raw = hashes[start : start + _VOTES_PER_CHUNK].view(np.uint8)
        votes += (
            np.unpackbits(raw, bitorder="little")
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int.from_bytes(majority, "little", signed=True)
