"""Select or drop flagged documents without shuffling the text of the whole corpus.

Flags are a materialised table with a `row_key` column. A small flag table is broadcast. For a
larger one, a size-bounded Bloom filter is broadcast instead, and only the documents that pass it
are shuffled for the exact join. A saturated filter produces more false positives, which costs time
but never changes the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm import corpus
from regulars.operators.joins import is_broadcastable
from regulars.sources.scratch import materialise

MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def join_flags(rows: DataFrame, flags: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows to their flags on `row_key`; `how` is 'inner', 'left' or 'left_anti'."""
    if is_broadcastable(flags):
        return rows.join(flags, "row_key", how)
    probed = _with_bloom_match(rows, flags)
    joined = probed.filter("passes").join(flags, "row_key", how)
    if how != "inner":
        joined = joined.unionByName(
            probed.filter("NOT passes"), allowMissingColumns=True
        )
    return joined.drop("passes")


def bloom_prefilter(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Return all flagged rows without shuffling them. The result may include false positives."""
    if is_broadcastable(flags):
        return rows.join(flags, "row_key", "left_semi")
    return _with_bloom_match(rows, flags).filter("passes").drop("passes")


def drop_flagged(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the unflagged documents with all their columns."""
    return join_flags(
        corpus.pack_rows(docs), flags.select("row_key"), "left_anti"
    ).select("row.*")


def drop_duplicate_documents(
    docs: DataFrame, members: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Keep all documents outside duplicate groups, plus one row per `row_key` in `survivors`.

    `members` has a `row_key` for every row in a duplicate group. Surviving rows are left in place
    unless the same row occurs more than once; only those rows are grouped to pick one.
    """
    tagged_keys = members.selectExpr("row_key", "false AS keeper").union(
        survivors.selectExpr("row_key", "true AS keeper")
    )
    key_counts = tagged_keys.groupBy("row_key").agg(
        F.expr("any(keeper) AS stays"), F.expr("count_if(NOT keeper) AS occurrences")
    )
    to_drop = key_counts.filter("occurrences > 1 OR NOT stays").drop("occurrences")
    to_drop = materialise(to_drop, "surplus")
    unique_docs = drop_flagged(docs, to_drop)
    repeated_keys = to_drop.filter("stays").select("row_key")
    if repeated_keys.isEmpty():
        return unique_docs
    grouped = join_flags(
        corpus.pack_rows(docs), materialise(repeated_keys, "repeated")
    ).groupBy("row_key")
    return unique_docs.union(
        grouped.agg(F.any_value("row").alias("row")).select("row.*")
    )


def _with_bloom_match(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `passes`, true for every flagged row. Each key sets a few bits of one filter word."""
    num_words = min(MAX_FILTER_WORDS, flags.count() // _KEYS_PER_WORD + 1)
    word_index = F.expr(f"pmod(xxhash64(row_key), {num_words})")
    bit_positions = (
        f"shiftright(hash(row_key), {6 * n}) & 63" for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = flags.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    might_contain = mask.bitwiseAND(F.col("set_bits")).eqNullSafe(mask)
    joined = rows.join(F.broadcast(bloom), word_index == F.col("word"), "left")
    return joined.select(*rows.columns, might_contain.alias("passes"))
