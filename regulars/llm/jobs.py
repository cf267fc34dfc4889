"""Jobs that run each corpus operator on a data directory's full tables with production settings.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations`, each stored
as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.errors import DataCheckError
from regulars.llm import bpe, corpus, token_files, warc
from regulars.llm.capture_index import build_capture_index
from regulars.llm.chat_format import audit_chats, format_chats
from regulars.llm.chat_layouts import normalise_turns, summarise_layouts
from regulars.llm.decontamination import flag_contaminated
from regulars.llm.exact_dedup import find_exact_duplicates
from regulars.llm.language import fit_language_classifier, predict_languages
from regulars.llm.simhash import find_near_duplicates
from regulars.llm.tokenizer_files import tokenizer_path
from regulars.llm.toxicity import (
    THRESHOLD,
    FactorizationMachine,
    fit_toxicity,
    score_toxicity,
)
from regulars.llm.url_filter import ALLOW, BLOCK, UrlRule, TrustSettings, classify_urls
from regulars.sources.outputs import Output

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back and return their merged capture index."""
    with Output.named(spark, output_dir, "archives").publish() as version:
        warc.write_archives(read(spark, data_dir, "pages"), version.folder)
    index = build_capture_index(
        warc.read_archives(spark, version.folder, payloads=False)
    )
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*leading_cols, *index.drop(*leading_cols).columns)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return encode_with_digests(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document that contains a benchmark item, with details of its best match."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def publish_chats(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Format JSON chat records in any supported layout, write them and audit the output.

    An unrecognised record would leave a gap in its conversation. Any such records are quarantined
    in `unmatched_chats` and summarised in `unmatched_chat_census`; the job fails without publishing.
    """
    spark = records.sparkSession
    turns = normalise_turns(records)
    unmatched = (
        turns.filter("layout IS NULL").drop("role").withColumnRenamed("text", "record")
    )
    if count := unmatched.count():
        quarantine = Output.named(spark, output_dir, "unmatched_chats")
        layout_summary = summarise_layouts(quarantine.save_table(unmatched))
        Output.named(spark, output_dir, "unmatched_chat_census").save_table(
            layout_summary
        )
        raise DataCheckError(
            f"{count} chat records fit no known layout; see {quarantine.path}"
        )
    output = Output.named(spark, output_dir, "formatted_chats")
    return audit_chats(output.save_table(format_chats(turns)))


def formatted_chats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format and publish all conversations, detecting the layout from the table's columns."""
    conversations = read(spark, data_dir, "conversations")
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
    turn = F.col("turn") if "turn" in conversations.columns else F.lit(0).alias("turn")
    return publish_chats(conversations.select("conv_id", turn, record), output_dir)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset and checksum."""
    docs = read(spark, data_dir, "documents")
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    with Output.named(spark, output_dir, "token_shards").publish() as version:
        token_files.write_token_files(docs, version.folder, tokenizer, END_OF_DOCUMENT)
    tokens_df = token_files.read_token_files(spark, version.folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of three."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag each group's row to keep."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the labelled documents, holding out one fifth."""
    labels = read(spark, data_dir, "labels").filter(~_toxicity_holdout())
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _toxicity_holdout().alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = corpus.in_fold(3, 1)
    predictions = predict_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to its host's trust score."""
    return classify_urls(
        read(spark, data_dir, "pages"), URL_RULES, TrustSettings(tie_subdomains=True)
    )


def _toxicity_holdout() -> Column:
    return corpus.in_fold(5, 0)
