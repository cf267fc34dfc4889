import hashlib
import re
from collections import defaultdict
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs
from regulars.llm.exact_dedup import Equality, drop_exact_copies, find_exact_duplicates
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    with_clashing_columns,
)

ROWS = [
    *edge_case_rows(),
    (100, "a b"),
    (101, "a  b\n"),
    (102, "\tab  "),
    (None, "a b  "),
    (103, "A b"),
    (104, "a\u00a0b"),
    *((200 + n, "the same text") for n in range(900)),
]
COLLIDING_HASH_EQUALITY = Equality(
    content_hash=lambda content: (F.length(content) % 2).cast("string")
)


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        yield hashlib.sha256(content.encode()).hexdigest(), members


def expected_report(rows):
    return [
        (doc_id, members[0][0], len(members), rank == 0, digest)
        for digest, members in brute_force_duplicate_groups(rows)
        for rank, (doc_id, _) in enumerate(members)
    ]


@pytest.mark.parametrize(
    "equality", [Equality(), COLLIDING_HASH_EQUALITY], ids=["md5", "colliding hash"]
)
def test_groups_match_brute_force(spark, equality):
    docs = with_clashing_columns(create_documents_df(spark, ROWS))
    assert sorted_rows(find_exact_duplicates(docs, equality)) == sorted_rows(
        expected_report(ROWS)
    )
    deduplicated_df = drop_exact_copies(docs, equality)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = [members[0] for _, members in brute_force_duplicate_groups(ROWS)]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        canonical_rows
    )


@pytest.mark.parametrize(
    "equality", [Equality(), COLLIDING_HASH_EQUALITY], ids=["md5", "colliding hash"]
)
def test_salting_skewed_group_preserves_result(spark, no_broadcasts, equality):
    assert sorted_rows(
        find_exact_duplicates(create_documents_df(spark, ROWS), equality)
    ) == sorted_rows(expected_report(ROWS))


def test_keeps_smallest_id_when_no_characters_are_ignored(spark):
    docs = create_documents_df(spark, [(3, "a b"), (2, "a b"), (1, "ab")])
    assert sorted_rows(drop_exact_copies(docs, Equality(ignored=None))) == [
        (1, "ab"),
        (2, "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (files("regulars.llm") / "exact_duplicates.sql").read_text()
    )
    result = jobs.exact_duplicates(spark, corpus_dir)
    assert result.columns == expected.columns
    assert sorted_rows(result) == sorted_rows(expected.fetchall())
