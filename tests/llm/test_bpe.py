import hashlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from regulars.errors import InputError
from regulars.llm import bpe, jobs
from regulars.llm.tokenizer_files import ID_TYPE, tokenizer_path, build_cached_encoder
from regulars.sources.local import local_frame
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    with_clashing_columns,
)

TOKENIZERS = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85aAzéÿİß×ΣЖ語1٣.,'@[<=\u0301\u0338",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def merge_by_rank(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab", max_size=40),
)
def test_backtracking_encoder_matches_merge_by_rank(merge_indices, word):
    vocab, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = vocab[left % len(vocab)], vocab[right % len(vocab)]
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)
    encoder = bpe.BacktrackingEncoder(
        {"vocab": {token: i for i, token in enumerate(vocab)}, "merges": merges}
    )
    assert [vocab[token_id] for token_id in encoder(word)] == merge_by_rank(
        word, merges
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_word_splitting_preserves_token_ids(name, text):
    tokenizer = library(name)
    encode = build_cached_encoder(tokenizer, lambda word: packed_ids(tokenizer, word))
    assert encode(text) == packed_ids(tokenizer, text)


def test_text_is_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer.from_str(library(jobs.BYTE_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    assert (
        build_cached_encoder(tokenizer, lambda word: f"<{word}>".encode())("a b, c")
        == b"<a b, c>"
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_cases_match_tokenizers_library(spark, name):
    unicode_text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x1FFFF, 7)]))
    rows = [*edge_case_rows(), (99, unicode_text), (98, "ab" * 40_000 + "c")]
    tokenizer = library(name)
    expected = []
    for doc_id, text in rows:
        ids = np.frombuffer(packed_ids(tokenizer, text), ID_TYPE)
        decoded = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        expected.append((doc_id, len(ids), ids.tobytes(), decoded))
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    path = tokenizer_path(name)
    assert sorted_rows(bpe.round_trip(docs_df, path)) == sorted_rows(expected)
    assert sorted_rows(bpe.decode(bpe.encode(docs_df, path), path)) == sorted_rows(
        row[::3] for row in expected
    )


def test_handles_empty_input_and_null_token_ids(spark):
    path = tokenizer_path(jobs.WORD_TOKENIZER)
    assert bpe.round_trip(create_documents_df(spark, []), path).count() == 0
    null_ids_df = local_frame(spark, [(1, None)], "doc_id bigint, token_ids binary")
    assert sorted_rows(bpe.decode(null_ids_df, path)) == [(1, "")]


def test_rejects_non_bpe_tokenizer(spark, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, unk_token="a")).save(
        str(tmp_path / "words.json")
    )
    with pytest.raises(InputError):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "words.json"))


def test_round_trip_job_matches_tokenizers_library(spark, corpus_dir):
    tokenizer = library(jobs.WORD_TOKENIZER)
    expected = []
    for row in jobs.read(spark, corpus_dir, "documents").collect():
        ids = np.frombuffer(packed_ids(tokenizer, row.text), ID_TYPE)
        decoded = tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in (ids, decoded)),
            )
        )
    assert sorted_rows(jobs.bpe_round_trip(spark, corpus_dir)) == sorted_rows(expected)
