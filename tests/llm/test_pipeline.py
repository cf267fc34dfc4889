"""End-to-end pipeline tests on synthetic documents."""

from unittest import mock

import pytest

import corpus_pipeline
from regulars.llm import latent_space
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)
LONG_TEXT = generate_text("original", 3_000)
BASE_ROWS = [
    (n, generate_text(n, 40) + " zork" * (n % 5 == 0)) for n in range(100, 700)
]
DUPLICATE_AND_CONTAMINATED_ROWS = [
    (800, LONG_TEXT),
    (801, LONG_TEXT.replace(" ", "", 1)),
    (802, LONG_TEXT.upper()),
    (803, f"{generate_text('around', 90)} {BENCHMARK_ITEM}"),
]


def write_folder(spark, folder, rows):
    labels = [(doc_id, int("zork" in (text or ""))) for doc_id, text in rows]
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    local_frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark = local_frame(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        edge_case_rows() + BASE_ROWS + DUPLICATE_AND_CONTAMINATED_ROWS,
    )


def test_each_stage_removes_only_expected_documents(spark, folder):
    removed_ids_by_stage = {
        "toxicity": list(range(100, 700, 5)),
        # Of the four blank texts, keep the whitespace-only one. Keep one copy of the duplicate row.
        "exact_dedup": [-2, -1, None, 50, 801],
        "simhash_near_dedup": [802],
        "benchmark_decontamination": [803],
    }
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    remaining_ids = [row.doc_id for row in docs.collect()]
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name)
        for doc_id in removed_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == schema and sorted_rows(
            docs.select("doc_id")
        ) == sorted_rows(zip(remaining_ids)), name

    encoded = corpus_pipeline.run(spark, folder)
    assert sorted_rows(encoded) == sorted_rows(
        corpus_pipeline.encode_documents(spark, docs, folder)
    )


def test_decontamination_fits_latent_space_on_all_input_documents(spark, folder):
    docs = create_documents_df(spark, BASE_ROWS)
    passage_counts = []
    original_corpus_images = latent_space.corpus_images

    def record_passage_count(*args):
        passage_count, images = original_corpus_images(*args)
        passage_counts.append(passage_count)
        return passage_count, images

    with mock.patch.object(latent_space, "corpus_images", record_passage_count):
        corpus_pipeline.remove_benchmark_leaks(spark, docs, folder)
    assert passage_counts == [2 * len(BASE_ROWS)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0
