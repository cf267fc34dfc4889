"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and encoding.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last only filters rows and preserves the input schema, regardless of column names.

Null texts are treated as empty, so empty documents are deduplicated to a single row. Rows with null
or duplicate ids are evaluated by their text, and duplicate rows are reduced to one. Long texts are
not truncated. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from regulars.llm import jobs
from regulars.llm.decontamination import drop_contaminated
from regulars.llm.exact_dedup import drop_exact_copies
from regulars.llm.simhash import drop_near_copies
from regulars.llm.toxicity import drop_toxic
from regulars.sources.scratch import scratch_path, scratch_scope, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data in `sf_dir`; keep documents scoring below 0.5."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return jobs.encode_with_digests(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_path)
    return docs
