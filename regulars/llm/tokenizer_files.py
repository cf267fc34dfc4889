"""Load tokenizer files and encode text with a word-level cache to avoid re-encoding words.

Token ids are stored in `binary` columns as little-endian unsigned 32-bit integers, which Spark
transfers as a single buffer and `numpy.frombuffer(ids, ID_TYPE)` reads without copying.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from regulars.errors import InputError
from regulars.llm.batches import MemoCache

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 340_000

# The characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word ends at whitespace, or where a Latin-1 letter is followed by a digit or punctuation.
_WORD = re.compile(
    rf" ?[{_LETTERS}]++(?![^\x00-\x40])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+"
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = (
    "It's  a Test,\n\n of élan.\u00a0 \tWe'll x2 10000 a-b (c).\r\n'd!  e\u0301 ."
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def read_tokenizer(path: str) -> str:
    """Return tokenizer JSON with truncation and padding disabled. Executors never open the file."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def build_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Build a function that normalises and pre-tokenises text into pieces for the subword model.

    Most words contain only letters. If the tokenizer maps those character by character, they go
    through a translation table instead, which is several times faster.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [normalized]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
    char_map = {ord(char): "".join(pre_tokenize(char)) for char in f" {letters}"}
    if any(
        pre_tokenize(word) != [word.translate(char_map)]
        for word in (letters * 2, f" {letters}")
    ):
        return pre_tokenize
    is_plain = _PLAIN_WORD.fullmatch
    return lambda text: (
        [text.translate(char_map)] if is_plain(text) else pre_tokenize(text)
    )


def has_plain_added_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether all added tokens are matched literally, regardless of context."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_normalizer = tokenizer.normalizer is not None
    return not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and has_normalizer)
        for token in added_tokens
    )


def build_cached_encoder(
    tokenizer: Tokenizer,
    encode: Callable[[str], bytes],
    cache_size: int = WORD_CACHE_SIZE,
) -> Callable[[str], bytes]:
    """Build a full-text encoder from `encode`, which handles segments without added tokens.

    Text is split on added tokens and then into words, whose token ids are cached. If splitting into
    words would change the pre-tokenizer's output, each segment is encoded whole instead.
    """
    added_token_ids = {
        token.content: np.array(token_id, ID_TYPE).tobytes()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    longest_first = sorted(added_token_ids, key=len, reverse=True)
    split_on_added = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split
    pre_tokenize = build_pre_tokenizer(tokenizer)
    can_split = pre_tokenize(_PROBE_TEXT) == [
        piece for word in _WORD.findall(_PROBE_TEXT) for piece in pre_tokenize(word)
    ]
    encode_cached = MemoCache(encode, cache_size).__getitem__

    def encode_segment(segment: str) -> bytes:
        return (
            b"".join(map(encode_cached, _WORD.findall(segment)))
            if can_split
            else encode(segment)
        )

    def encode_text(text: str) -> bytes:
        parts = split_on_added(text)
        return b"".join(
            added_token_ids[part] if index % 2 else encode_segment(part)
            for index, part in enumerate(parts)
        )

    return encode_text
