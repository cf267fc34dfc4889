import pytest

from regulars.llm import corpus, marks
from regulars.llm.exact_dedup import drop_exact_copies
from regulars.llm.simhash import drop_near_copies
from regulars.sources.scratch import materialise
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    with_clashing_columns,
)

ROWS = [*edge_case_rows(), *((n, f"text {n}") for n in range(100, 3_000))]


@pytest.mark.parametrize(
    "filter_words", [marks.MAX_FILTER_WORDS, 1], ids=["roomy", "overfull"]
)
def test_bloom_filter_does_not_affect_results(
    spark, no_broadcasts, monkeypatch, filter_words
):
    monkeypatch.setattr(marks, "MAX_FILTER_WORDS", filter_words)
    docs = with_clashing_columns(create_documents_df(spark, ROWS))
    predicate = "nvl(doc_id, 0) % 10 = 0"
    flagged_keys = materialise(
        corpus.pack_rows(docs.filter(predicate)).select("row_key").distinct(), "marks"
    )
    matched_df = marks.join_flags(corpus.pack_rows(docs), flagged_keys).select("row.*")
    assert sorted_rows(matched_df) == sorted_rows(docs.filter(predicate))
    candidates_df = marks.bloom_prefilter(corpus.pack_rows(docs), flagged_keys).select(
        "row.*"
    )
    assert sorted_rows(candidates_df.filter(predicate)) == sorted_rows(matched_df)
    assert sorted_rows(marks.drop_flagged(docs, flagged_keys)) == sorted_rows(
        docs.filter(f"NOT {predicate}")
    )


def test_duplicated_canonical_row_is_kept_once_without_broadcast(spark, no_broadcasts):
    duplicate_rows = [(None, "a"), (None, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "b")]
    docs = with_clashing_columns(
        create_documents_df(spark, [*duplicate_rows, (2, "c")])
    )
    members_df = corpus.pack_rows(create_documents_df(spark, duplicate_rows))
    canonical_df = corpus.pack_rows(create_documents_df(spark, [(None, "a"), (2, "b")]))
    deduplicated_df = marks.drop_duplicate_documents(docs, members_df, canonical_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        [(None, "a"), (2, "b"), (2, "c")]
    )


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_selects_canonical_rows_in_one_scan_without_shuffle(spark, capsys, drop_copies):
    docs = materialise(
        create_documents_df(spark, [(n, f"text {n % 5}") for n in range(50)]),
        "documents",
    )
    deduplicated_df = drop_copies(docs)
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("text:string") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted_rows(deduplicated_df.select("doc_id")) == [(n,) for n in range(5)]


def test_bloom_filter_has_low_false_positive_rate(spark):
    packed_df = corpus.pack_rows(create_documents_df(spark, ROWS))
    candidates_df = marks._with_bloom_match(
        packed_df, packed_df.filter("row.doc_id < 1000")
    ).filter("passes")
    assert candidates_df.filter("row.doc_id >= 1000").count() < 40
