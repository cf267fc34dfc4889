"""Synthetic texts and edge-case rows shared by all corpus operator tests."""

import random

from pyspark.sql import functions as F

from regulars.sources.local import local_frame

SYLLABLES = "ka lo mi nu pe ra si tu vo we ba do fi gu ha jo".split()
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key hash content rank tag score fingerprint component count draw label toxic item_id"
    " host path links digest payload original seconds part stretch n_tokens token_ids a.b"
).split()


def generate_text(seed, num_words):
    """Generate a text of synthetic words, of which a few are common and most are rare."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], [3, 2, 3, 2], k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "It's İSTANBUL, ΟΔΟΣ.  Straße\u00a0x  \u2003y e\u0301 \x00\x1c.",
    "日本語のテキスト 😀👍🏽 مرحبا",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 5_000,
    generate_text("long", 60_000),
]


def edge_case_rows():
    """Return edge-case texts, a duplicate row, a duplicate id with different text, and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=-2))
    duplicate = (50, generate_text("twice", 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (50, generate_text("other", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def create_documents_df(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df):
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(F.lit(name).alias(name) for name in missing_columns))


def sorted_rows(rows):
    """Return a sorted list of tuples for order-insensitive comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
