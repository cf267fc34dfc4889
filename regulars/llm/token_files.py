"""Read and write training shards: concatenated token ids with Elias-Fano document boundaries.

A shard file is little-endian and contains: a header (magic, shard number, token count, bytes per
id); the token ids, two bytes each if the vocabulary fits and four otherwise; the document
boundaries and document ids, both Elias-Fano encoded; and a trailing magic. `_manifest.json` lists
the shards in order with their sizes. It is written last, so a folder without it is incomplete.

Documents are range-partitioned by id, and each task encodes and writes its own partition. Null text
is treated as empty and produces only the end token. Rows with duplicate ids are all written,
ordered by a hash of their text. Rows with a null id cannot be ordered and are dropped. Empty input
produces a manifest with no shards.
"""

import struct
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.errors import DataCheckError
from regulars.llm import binary_files, corpus, elias_fano, tokenizer_files
from regulars.llm.batches import (
    CHUNK_BYTES,
    Batches,
    cache_per_worker,
    slice_by_size,
    iter_text_chunks,
)
from regulars.llm.tokenizer_files import ID_TYPE
from regulars.sources import files

SHARD_TOKENS = 1 << 22
WORD_CACHE_SIZE = 690_000
SUFFIX = ".tokens"
MANIFEST = "_manifest.json"
_MAGIC = b"EFTOK01\0"
_HEADER = "<8sQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


class TokenShard:
    """Random-access reader for the documents in one shard, which may be a memory-mapped file."""

    def __init__(self, content: bytes | memoryview):
        if (
            bytes(content[: len(_MAGIC)]) != _MAGIC
            or bytes(content[-len(_MAGIC) :]) != _MAGIC
        ):
            raise DataCheckError("not a token shard, or one that was cut short")
        _, self.number, num_tokens, id_bytes = struct.unpack_from(_HEADER, content)
        self.ids = np.frombuffer(content, f"<u{id_bytes}", num_tokens, _HEADER_BYTES)
        self.boundaries = elias_fano.EliasFano(content, _HEADER_BYTES + self.ids.nbytes)
        self.doc_ids = elias_fano.EliasFano(content, self.boundaries.end)

    def __len__(self) -> int:
        return self.doc_ids.count

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[
            self.boundaries.select(index) : self.boundaries.select(index + 1)
        ]

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        index = bisect_left(range(len(self)), doc_id, key=self.doc_ids.select)
        if index == len(self) or self.doc_ids.select(index) != doc_id:
            raise KeyError(doc_id)
        return self[index]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode all documents, each followed by `end_id`, into a new folder in ascending id order.

    A shard is flushed once it has at least `shard_tokens` tokens; documents are never split.
    """
    spark = docs.sparkSession
    corpus.limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, _build_text_encoder, tokenizer_files.read_tokenizer(tokenizer_path)
    )

    def build_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        (encode_text, max_token_id), end_bytes = (
            get_encoder(),
            np.array(end_id, ID_TYPE).tobytes(),
        )
        id_type = np.dtype("<u2") if max(max_token_id, end_id) < 1 << 16 else ID_TYPE
        shard_numbers = count(TaskContext.get().partitionId() << 32)
        doc_ids, boundaries, tokens = [], [0], bytearray()
        for chunk in iter_text_chunks(batches):
            for doc_id, text in zip(*chunk.to_pydict().values()):
                tokens += encode_text(text) + end_bytes
                doc_ids.append(doc_id)
                boundaries.append(len(tokens) // ID_TYPE.itemsize)
                if boundaries[-1] >= shard_tokens:
                    yield _serialise_shard(
                        next(shard_numbers), doc_ids, boundaries, tokens, id_type
                    )
                    doc_ids, boundaries, tokens = [], [0], bytearray()
        if doc_ids:
            yield _serialise_shard(
                next(shard_numbers), doc_ids, boundaries, tokens, id_type
            )

    sorted_docs = (
        corpus.texts(docs.filter("doc_id IS NOT NULL"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    shards = sorted_docs.mapInArrow(
        build_shards,
        "number bigint, first_doc_id bigint, documents bigint, tokens bigint, content binary",
    )
    observation = Observation()
    shard_metadata = F.collect_set(F.struct(*shards.columns[:-1])).alias("shards")
    binary_files.write_files(
        shards.observe(observation, shard_metadata), folder, SUFFIX
    )
    manifest = [shard.asDict() for shard in sorted(observation.get["shards"])]
    files.write_json(
        spark, f"{folder}/{MANIFEST}", {"end_id": end_id, "shards": manifest}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and packed `token_ids`."""
    shards = files.read_json(spark, f"{folder}/{MANIFEST}")["shards"]
    if sum(name.endswith(SUFFIX) for name in files.list_names(spark, folder)) < len(
        shards
    ):
        raise DataCheckError(f"{folder} lacks shards that its manifest lists")
    offsets = accumulate((shard["tokens"] for shard in shards), initial=0)
    shard_offsets_bc = spark.sparkContext.broadcast(
        {shard["number"]: offset for shard, offset in zip(shards, offsets)}
    )

    def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = TokenShard(memoryview(content.as_buffer()))
                yield from _iter_document_batches(
                    shard, shard_offsets_bc.value[shard.number]
                )

    return binary_files.read_files(spark, folder, f"*{SUFFIX}").mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _build_text_encoder(description: str) -> tuple[Callable[[str], bytes], int]:
    """Return an encoder whose packed ids match `Tokenizer.encode`, and the maximum token id."""
    tokenizer = Tokenizer.from_str(description)
    pre_tokenize = tokenizer_files.build_pre_tokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize
    max_token_id = max(tokenizer.get_vocab().values())

    def encode_word(word: str) -> bytes:
        return array(
            "I", [token.id for piece in pre_tokenize(word) for token in tokenize(piece)]
        ).tobytes()

    def encode_uncached(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if tokenizer_files.has_plain_added_tokens(tokenizer):
        return (
            tokenizer_files.build_cached_encoder(
                tokenizer, encode_word, WORD_CACHE_SIZE
            ),
            max_token_id,
        )
    return encode_uncached, max_token_id


def _serialise_shard(
    shard_number: int,
    doc_ids: list[int],
    boundaries: list[int],
    tokens: bytearray,
    id_type: np.dtype,
) -> pa.RecordBatch:
    parts = [
        struct.pack(_HEADER, _MAGIC, shard_number, boundaries[-1], id_type.itemsize),
        np.frombuffer(tokens, ID_TYPE).astype(id_type),
        elias_fano.encode(boundaries),
        elias_fano.encode(doc_ids),
        _MAGIC,
    ]
    return pa.record_batch(
        {
            "number": [shard_number],
            "first_doc_id": doc_ids[:1],
            "documents": [len(doc_ids)],
            "tokens": boundaries[-1:],
            "content": [b"".join(parts)],
        }
    )


def _iter_document_batches(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    boundaries = np.array(
        [shard.boundaries.select(index) for index in range(len(shard) + 1)]
    )
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    for span in slice_by_size(sizes, CHUNK_BYTES):
        doc_tokens = (
            shard.ids[start : start + size]
            for start, size in zip(starts[span], sizes[span])
        )
        yield pa.record_batch(
            {
                "doc_id": [
                    shard.doc_ids.select(index)
                    for index in range(span.start, span.stop)
                ],
                "start": starts[span] + shard_offset,
                "n_tokens": sizes[span],
                "token_ids": [
                    tokens.astype(ID_TYPE).tobytes() for tokens in doc_tokens
                ],
            }
        )
