import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regulars.errors import DataCheckError
from regulars.llm import elias_fano, jobs
from regulars.llm.token_files import TokenShard, read_token_files, write_token_files
from regulars.llm.tokenizer_files import ID_TYPE, tokenizer_path
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.BYTE_TOKENIZER)


def reference_token_ids(path, texts, end_id):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], ID_TYPE) for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
def test_select_returns_every_value(values):
    sequence = elias_fano.EliasFano(b"pad" + elias_fano.encode(values), offset=3)
    assert [sequence.select(index) for index in range(sequence.count)] == values


def test_encoded_offsets_use_near_minimal_space():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1_000, 20_000))
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < np.log2(1_000) + 2.3
    sequence = elias_fano.EliasFano(encoded)
    assert [sequence.select(index) for index in range(len(values))] == values.tolist()
    with pytest.raises(IndexError):
        sequence.select(len(values))
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_edge_cases_round_trip_in_order_across_shards(
    spark, tmp_path, path, end_id, id_bytes
):
    rows = [
        *edge_case_rows(),
        (-(2**63), "x"),
        (2**63 - 1, "y"),
        *((n * n, generate_text(n, n)) for n in range(10, 90)),
    ]
    shard_dir = tmp_path / "shards"
    write_token_files(
        with_clashing_columns(create_documents_df(spark, rows)),
        str(shard_dir),
        path,
        end_id,
        500,
    )
    actual = read_token_files(spark, str(shard_dir)).orderBy("start").collect()

    doc_ids, texts = zip(*(row for row in rows if row[0] is not None))
    expected = reference_token_ids(path, texts, end_id)
    assert [row.doc_id for row in actual] == sorted(doc_ids)
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert sorted_rows((row.doc_id, row.token_ids) for row in actual) == sorted_rows(
        zip(doc_ids, map(bytes, expected))
    )

    shards = [TokenShard(file.read_bytes()) for file in shard_dir.glob("*.tokens")]
    assert len(shards) > 10 and {shard.ids.itemsize for shard in shards} == {id_bytes}
    first_shard = min(shards, key=lambda shard: shard.number)
    assert first_shard.find(-2).tolist() == [end_id]
    with pytest.raises(KeyError):
        first_shard.find(-3)


def test_rejects_truncated_shard(spark, tmp_path, path):
    write_token_files(
        create_documents_df(spark, [(1, "a text")]), str(tmp_path / "shards"), path, 2
    )
    (file,) = (tmp_path / "shards").glob("*.tokens")
    with pytest.raises(DataCheckError):
        TokenShard(file.read_bytes()[:-1])


def test_empty_input_returns_no_rows(spark, tmp_path, path):
    write_token_files(create_documents_df(spark, []), str(tmp_path / "shards"), path, 2)
    assert read_token_files(spark, str(tmp_path / "shards")).count() == 0


def test_job_matches_tokenizers_library(spark, corpus_dir, path):
    docs = jobs.read(spark, corpus_dir, "documents").orderBy("doc_id").collect()
    token_ids = reference_token_ids(
        path, [row.text for row in docs], jobs.END_OF_DOCUMENT
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (row.doc_id for row in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted_rows(jobs.token_shards(spark, corpus_dir)) == sorted_rows(expected)
