"""URL verdicts from rules and, where no rule fits, from trust that spreads over the host graph.

Rules seed the graph: a host starts with as much trust as the share of its pages that rules allow,
and as much distrust as the share that they block. Personalised PageRank carries trust along links,
since good hosts seldom link to bad ones, and distrust against them, since hosts that link to bad
ones are suspect (Gyongyi et al., "Combating web spam with TrustRank", 2004; Krishnan and Raj, "Web
spam detection with Anti-Trust Rank", 2006). Everything is a built-in expression.

A url that is null or lacks `://` has an empty host and path, fits no rule and is allowed, like
every host that no distrust reaches. A null html has no links. Each row gets its own verdict, so
null or repeated ids pass through. An empty table gives no rows.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.operators.joins import lazy_hot_keys, join_dimension
from regulars.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
_STEPS_PER_TABLE = 5
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """Fits a host and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TrustSettings:
    """A host is blocked if its distrust exceeds its trust by `block_margin`.

    Scores are scaled so that a wholly blocked host without links has distrust 1, at any graph size.
    With `tie_subdomains`, a host and its parent domain count as linking to each other, which
    gives a crawl without links between hosts a graph as well.

    Scores spread until further steps could add no more than `tolerance` of their total. `steps`, if
    given, is the most links that they may travel from a seed.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    steps: int | None = None
    block_margin: float = 0.75
    tie_subdomains: bool = False

    def __post_init__(self) -> None:
        if self.tolerance <= 0 or not 0 <= self.damping < 1:
            raise ValueError(
                "propagation needs a positive tolerance and a damping in [0, 1)"
            )
        if self.steps is not None and self.steps < 1:
            raise ValueError("propagation needs at least one step")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: TrustSettings = TrustSettings(),
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Per page: `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    The longest fitting rule decides; of equally long ones that with the longer host, then a block.
    `listed_hosts` adds seeds of any number, as rows of `host`, `trust` and `distrust`.
    """
    located = pages.select(
        "page_id",
        _lower_ascii(
            F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 2).alias("path"),
        F.array_distinct(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
        ).alias("links"),
    )
    ruled = materialise(located.withColumn("ruling", _match_rule(rules)), "ruled")
    hosted = ruled.filter("host != ''")
    seeds = hosted.groupBy("host").agg(
        *(
            F.avg(F.col("ruling.verdict").eqNullSafe(verdict).cast("double")).alias(
                name
            )
            for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
        )
    )
    seeds = materialise(seeds, "hosts")
    links = hosted.selectExpr("host AS source", "explode(links) AS target")
    links = links.withColumn("target", _lower_ascii(F.col("target")))
    if settings.tie_subdomains:
        links = links.union(_build_subdomain_links(seeds))
    if listed_hosts is not None:
        seeds = seeds.union(
            listed_hosts.select(_lower_ascii(F.col("host")), "trust", "distrust")
        )
    scored = join_dimension(
        ruled.drop("links"), propagate_trust(links, seeds, settings), "host", "page_id"
    )
    by_graph = F.when(
        F.expr("distrust - trust") >= settings.block_margin, BLOCK
    ).otherwise(ALLOW)
    return scored.fillna(0.0, ["trust", "distrust"]).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", by_graph).alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, settings: TrustSettings = TrustSettings()
) -> DataFrame:
    """`trust` and `distrust` per `host`, from links of `source` to `target` and seeds of both.

    Each step is `score = seed + damping * inflow`, where a host divides its trust among the hosts
    it links to and its distrust among those that link to it. Both travel in the same join. What
    reaches a dead end stays there, which rescales the usual PageRank but keeps its order. Repeated
    links count once; links of a host to itself or with a null end do not count. Null, NaN and
    negative seeds count as zero.
    """
    arcs = _build_weighted_edges(links)
    hubs = lazy_hot_keys(arcs, "host")
    usable = (
        f"greatest(nanvl({name}, 0), 0D) AS {name}" for name in ("trust", "distrust")
    )
    seeds = seeds.selectExpr("host", *usable).filter("trust > 0 OR distrust > 0")
    scores, masses = seeds, _score_totals(seeds)
    for step in count(1):
        inflow = join_dimension(
            arcs, scores, "host", "neighbour", "inner", hubs
        ).select(
            F.col("neighbour").alias("host"),
            (F.expr("trust * trust_share") * settings.damping).alias("trust"),
            (F.expr("distrust * distrust_share") * settings.damping).alias("distrust"),
        )
        totals = (F.sum(name).alias(name) for name in ("trust", "distrust"))
        scores = inflow.unionByName(seeds).groupBy("host").agg(*totals)
        if step == settings.steps:
            return materialise(scores, "scores")
        if step % _STEPS_PER_TABLE == 0:
            scores = materialise(scores, "scores")
            earlier, masses = masses, _score_totals(scores)
            if _has_converged(earlier, masses, settings):
                return scores


def _score_totals(scores: DataFrame) -> Sequence[float]:
    return scores.selectExpr("nvl(sum(trust), 0)", "nvl(sum(distrust), 0)").first()


def _has_converged(
    earlier: Sequence[float], masses: Sequence[float], settings: TrustSettings
) -> bool:
    """Scores only rise, and each step adds at most `damping` times what the one before added.

    So the gain between two stored tables bounds all that is still to come, as a geometric series.
    """
    decay = settings.damping**_STEPS_PER_TABLE
    to_come = (
        (now - before) * decay / (1 - decay) for before, now in zip(earlier, masses)
    )
    return not any(
        rest > settings.tolerance * now for rest, now in zip(to_come, masses)
    )


def _build_weighted_edges(links: DataFrame) -> DataFrame:
    """Each link in both directions, with the share of its host's score that it carries."""
    distinct = links.select("source", "target").filter("source != target").distinct()
    arcs = distinct.selectExpr(
        "stack(2, source, true, target, target, false, source) AS (host, forward, neighbour)"
    )
    arcs = materialise(
        arcs.selectExpr("*", "concat(int(forward), host) AS outlet"), "arcs"
    )
    degrees = materialise(
        arcs.groupBy("outlet").agg(F.count("*").alias("degree")), "degrees"
    )
    weighted = join_dimension(
        arcs, degrees, "outlet", spread_by="neighbour"
    ).selectExpr(
        "host",
        "neighbour",
        "int(forward) / degree AS trust_share",
        "int(NOT forward) / degree AS distrust_share",
    )
    return materialise(weighted, "shares")


def _build_subdomain_links(hosts: DataFrame) -> DataFrame:
    """Links both ways between each host and the domain above it, unless that is a top-level one."""
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\.[^.\d][^.]*)$", 1).alias("parent")
    children = hosts.select("host", parent).filter("parent != ''")
    return children.selectExpr(
        "stack(2, host, parent, parent, host) AS (source, target)"
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """The name and verdict of the deciding rule. Long lists of hosts belong in a table."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")
    dotted = F.concat(F.lit("."), "host")
    ruling = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(rules, key=_precedence, reverse=True):
        fits = dotted.endswith(f".{host}") & F.col("path").startswith(path)
        named = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        ruling = ruling.when(fits, named)
    return ruling


def _precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
