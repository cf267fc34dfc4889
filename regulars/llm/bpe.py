"""Byte-pair encoding (BPE) with longest-match backtracking, and decoding with an offset table.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder
therefore takes the longest token that an Aho-Corasick automaton finds at the current position,
checks it against the previous token, and backtracks only when no token is compatible. It backtracks
from each position at most once, so it runs in time linear in the text length.

Normalisation and pre-tokenization follow the tokenizer file, which must define a byte-level BPE,
with or without an end-of-word suffix. Null text is treated as empty and produces no tokens. Each
row is encoded independently and in full, so null or duplicate ids pass through. Empty input
produces no rows.
"""

import json
import math
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.errors import InputError
from regulars.llm import corpus, tokenizer_files
from regulars.llm.batches import Batches, MemoCache, cache_per_worker, iter_text_chunks
from regulars.llm.tokenizer_files import ID_TYPE

PAIR_CACHE_SIZE = 150_000
# Sentinel for the end-of-word suffix. Byte-level pre-tokens never contain this character.
_WORD_END = "\uffff"
_NO_TOKEN = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and packed `token_ids`."""
    return _encode_documents(docs, tokenizer_path, decoding=False)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in the same task, returning the columns of `encode` plus `decoded`."""
    return _encode_documents(docs, tokenizer_path, decoding=True)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `decoded`. Nulls decode to an empty string."""
    get_decoder = cache_per_worker(
        encoded.sparkSession, OffsetDecoder, _read_validated_tokenizer(tokenizer_path)
    )

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "token_ids"):
            yield chunk.select(["doc_id"]).append_column(
                "decoded", get_decoder()(chunk["token_ids"])
            )

    ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return df.mapInArrow(decode_partition, "doc_id bigint, decoded string")


class BacktrackingEncoder:
    """Encodes one pre-token. Internally, tokens are indexed by rank: base symbols, then merges."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        self._ending = _WORD_END if suffix else ""
        tokens = [
            token for token in model["vocab"] if len(token.removesuffix(suffix)) == 1
        ]
        patterns = [
            token if len(token) == 1 else token[0] + _WORD_END for token in tokens
        ]
        self._parts: list[tuple[int, int] | None] = [None] * len(tokens)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {token: rank for rank, token in enumerate(tokens)}
        for left, right in model["merges"]:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges: if the parts are never adjacent, the token is never emitted.
            if None not in pair and self._can_meet(pair):
                self._merged[pair] = ranks[left + right] = len(tokens)
                self._parts.append(pair)
                tokens.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
        self._ids = [model["vocab"][token] for token in tokens]
        self._lengths = [len(pattern) for pattern in patterns]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, rank)
        self._automaton.make_automaton()
        self._next_shorter = [self._longest_prefix(pattern) for pattern in patterns]
        self._compatible = MemoCache(self._can_meet, PAIR_CACHE_SIZE)

    def __call__(self, pre_token: str) -> list[int]:
        pre_token += self._ending
        lengths = self._lengths
        compatible = self._compatible
        size = len(pre_token)
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, token in self._automaton.iter(pre_token):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens: list[int] = []
        dead_ends = bytearray(size + 1)
        position, token = 0, longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                dead_ends[position] = True
                token = tokens.pop()
                position -= lengths[token]
            end = position + lengths[token]
            if dead_ends[end] or (tokens and not compatible[tokens[-1], token]):
                token = self._next_shorter[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return [self._ids[token] for token in tokens]

    def _can_meet(self, pair: tuple[int, int]) -> bool:
        """Return whether two tokens are both formed before any merge across their boundary applies.

        Repeatedly splits the later-merged token. Merges of equal rank apply from left to right.
        """
        (left, right), rank_limit = pair, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _longest_prefix(self, pattern: str) -> int:
        prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
        matches = (
            self._automaton.get(prefix)
            for prefix in prefixes
            if prefix in self._automaton
        )
        return next(matches, _NO_TOKEN)


class OffsetDecoder:
    """Decodes packed token ids using a single buffer of token bytes and an offset table.

    If the tokenizer has no decoder, the raw tokens are joined with spaces.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        is_byte_level = config["decoder"] is not None
        to_bytes = _byte_level_reader() if is_byte_level else str.encode
        self._separator = b"" if is_byte_level else b" "
        tokens = (to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1))
        self._table = pa.array(tokens, pa.binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        rows = packed_ids.to_pylist()
        tokens = self._table.take(np.frombuffer(b"".join(rows), ID_TYPE))
        offsets = np.cumsum([0, *map(len, rows)]) // ID_TYPE.itemsize
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _byte_level_reader() -> Callable[[str], bytes]:
    """Return a function that converts a byte-level token to raw bytes.

    Printable Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return token_to_bytes


def _build_codec(description: str) -> tuple[Callable[[str], bytes], OffsetDecoder]:
    tokenizer = Tokenizer.from_str(description)
    pre_tokenize = tokenizer_files.build_pre_tokenizer(tokenizer)
    encoder = BacktrackingEncoder(json.loads(description)["model"])

    def encode_word(word: str) -> bytes:
        return b"".join(
            [array("I", encoder(pre_token)) for pre_token in pre_tokenize(word)]
        )

    return tokenizer_files.build_cached_encoder(tokenizer, encode_word), OffsetDecoder(
        description
    )


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, decoding: bool
) -> DataFrame:
    get_codec = cache_per_worker(
        docs.sparkSession, _build_codec, _read_validated_tokenizer(tokenizer_path)
    )

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode_text, decoder = get_codec()
        for chunk in iter_text_chunks(batches):
            ids = pa.array(map(encode_text, chunk["text"].to_pylist()), pa.binary())
            token_counts = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), ID_TYPE.itemsize
            )
            batch = pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": token_counts, "token_ids": ids}
            )
            yield batch.append_column("decoded", decoder(ids)) if decoding else batch

    schema = (
        "doc_id bigint, n_tokens bigint, token_ids binary"
        + ", decoded string" * decoding
    )
    return corpus.texts(corpus.prepare_for_udf(docs)).mapInArrow(
        encode_partition, schema
    )


def _read_validated_tokenizer(path: str) -> str:
    description = tokenizer_files.read_tokenizer(path)
    config = json.loads(description)
    model = config["model"]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and "ByteLevel" in json.dumps(config["pre_tokenizer"])
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and tokenizer_files.has_plain_added_tokens(Tokenizer.from_str(description))
        and _merges_in_dependency_order(model["merges"])
    )
    if not is_supported:
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    return description


def _merges_in_dependency_order(merges: list[list[str]]) -> bool:
    ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    return all(
        ranks.get(part, -1) < rank for rank, pair in enumerate(merges) for part in pair
    )
