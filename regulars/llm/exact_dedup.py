"""Exact duplicates: group by a 128-bit content hash, then compare bytes inside the groups.

Groups and their keepers are worked out on narrow digests. Texts are compared just for the rows that
share a hash, by grouping on the text itself, so that every task ships each distinct text once
however many copies it holds. A hash that turns out to have several texts is split by their bytes;
no other text is stored or joined. Everything is a built-in expression.

A null text counts as empty, and all empty texts form one group. Among equal texts the longest
original stays, then the smallest id; a null id comes last. Of rows that are equal in all of that,
one stays. An empty table gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm import corpus, marks
from regulars.operators.joins import join_dimension
from regulars.sources.scratch import materialise

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def md5_bytes(content: Column) -> Column:
    """The 16 bytes of an MD5 digest."""
    return F.unhex(F.md5(content))


@dataclass(frozen=True)
class Equality:
    """Texts are equal if they are identical once all matches of `ignored` are deleted."""

    ignored: str | None = ASCII_WHITE_SPACE
    content_hash: Callable[[Column], Column] = md5_bytes

    def content(self) -> Column:
        """The bytes of `text` that are compared."""
        text = F.coalesce("text", F.lit(""))
        return (
            F.regexp_replace(text, self.ignored, "") if self.ignored else text
        ).cast("binary")


def find_exact_duplicates(
    docs: DataFrame, equality: Equality = Equality()
) -> DataFrame:
    """Per row: `doc_id`, `keep_id`, `group_size`, `kept` and the content's `text_sha256`."""
    sha256 = F.sha2(equality.content(), 256).alias("text_sha256")
    return _build_verified_groups(docs, equality, sha256).selectExpr(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, equality: Equality = Equality()) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    members = _build_verified_groups(docs, equality).filter("group_size > 1")
    return marks.drop_duplicate_documents(docs, members, members.filter("kept"))


def _build_verified_groups(
    docs: DataFrame, equality: Equality, *more: Column
) -> DataFrame:
    """The groups by hash, split wherever the bytes inside one differ."""
    row_key = corpus.row_key().alias("row_key")
    content_hash = equality.content_hash(equality.content()).alias("hash")
    digests = materialise(
        docs.select(row_key, content_hash, _dedup_rank(), *more), "digests"
    )
    groups = _group_by_hash(digests)
    suspects = materialise(
        groups.filter("group_size > 1").select("row_key"), "suspects"
    )
    # A row that is wrongly let through has a hash of its own, so it cannot look like a collision.
    contents = marks.bloom_prefilter(docs.select(row_key, "text"), suspects).select(
        "row_key", equality.content().alias("content")
    )
    rehashed = equality.content_hash(F.col("content")).alias("hash")
    collisions = (
        contents.select("content")
        .distinct()
        .groupBy(rehashed)
        .count()
        .filter("count > 1")
    )
    collisions = materialise(collisions.select("hash"), "collisions")
    if collisions.isEmpty():
        return groups
    colliding = join_dimension(
        contents.select("*", rehashed), collisions, "hash", "row_key", "inner"
    )
    return _group_by_hash(_resolve_hash_collisions(digests, colliding))


def _dedup_rank() -> Column:
    """A value that no two rows share; the row with the lowest of a group stays."""
    return F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.monotonically_increasing_id().alias("tag"),
    ).alias("rank")


def _group_by_hash(digests: DataFrame) -> DataFrame:
    """Digests with `keep_id`, `group_size` and `kept` in place of their hash and rank."""
    shared = digests.groupBy("hash").agg(
        F.min("rank").alias("keeper"), F.count("*").alias("size")
    )
    shared = materialise(shared.filter("size > 1"), "shared")
    keeper = F.coalesce("keeper", "rank")
    groups = join_dimension(digests, shared, "hash", spread_by="rank").withColumns(
        {
            "keep_id": keeper["doc_id"],
            "group_size": F.coalesce("size", F.lit(1)),
            "kept": keeper == F.col("rank"),
        }
    )
    return materialise(groups.drop("hash", "rank", "keeper", "size"), "groups")


def _resolve_hash_collisions(digests: DataFrame, colliding: DataFrame) -> DataFrame:
    """Digests in which each distinct `content` of the colliding rows has a `hash` of its own."""
    colliding = materialise(
        colliding.withColumn("route", F.xxhash64("content")), "colliding"
    )
    variants = colliding.select(
        "route", F.col("content").alias("variant_content")
    ).distinct()
    variants = variants.withColumn("variant", F.monotonically_increasing_id())
    numbered = (
        join_dimension(
            colliding, materialise(variants, "variants"), "route", "row_key", "inner"
        )
        .filter("content = variant_content")
        .select("row_key", "hash", "variant")
        .distinct()
    )
    extended = digests.join(numbered, ["row_key", "hash"], "left").withColumn(
        "hash", F.concat_ws("/", F.hex("hash"), "variant")
    )
    return materialise(extended.drop("variant"), "digests")
