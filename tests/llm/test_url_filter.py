"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TrustSettings,
    classify_urls,
    propagate_trust,
)
from regulars.sources.local import local_frame
from tests.llm.samples import sorted_rows, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"
FAST_TRUST_SETTINGS = TrustSettings(steps=4)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://quiet.net?x=/": ("quiet.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x://É.org/fr/a\nb#c": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
        "a/b://example.com/de/http://x.org/": (
            "example.com",
            "/de/http://x.org/",
            "example.com/de/",
            BLOCK,
        ),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    html_samples = [None, "", "<a " * 20_000 + generate_text(0, 30_000)]
    rows = [(n or None, url, html_samples[n % 3]) for n, url in enumerate(expected)] * 2
    pages_df = with_clashing_columns(local_frame(spark, rows, PAGES_SCHEMA))
    classified_df = classify_urls(pages_df, jobs.URL_RULES, FAST_TRUST_SETTINGS).drop(
        "trust", "distrust"
    )
    assert sorted_rows(classified_df) == sorted_rows(
        (page_id, *expected[url]) for page_id, url, _ in rows
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    html_by_site = {
        "spam": '<a href="http://victim.test/">',
        "good": "<A class=x HREF='https://Vouched.test/a'>",
        "shill": '<a href="//spam.test/buy"><a href="/home">',
        "farm": "<a href=http://shill.test>",
        "vouched": '<a href="http://scam.test">',
        "scam": None,
        "victim": "see http://spam.test/ <img src='http://spam.test/'>",
    }
    pages_df = local_frame(
        spark,
        [(1, f"http://{site}.test/", html_by_site[site]) for site in html_by_site],
        PAGES_SCHEMA,
    )
    rules = [
        UrlRule(BLOCK, "spam.test", "/"),
        UrlRule(BLOCK, "scam.test", "/"),
        UrlRule(ALLOW, "good.test", "/"),
    ]
    classified_df = classify_urls(
        pages_df, rules, TrustSettings(steps=4, block_margin=0.5)
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == BLOCK
    }
    assert blocked_hosts == {"spam.test", "scam.test", "shill.test", "farm.test"}


def test_host_table_seeds_link_graph(spark):
    rows = [
        (1, "http://shill.test/", '<a href="//uncrawled.test">'),
        (2, "http://fine.test/", ""),
    ]
    seeds_df = local_frame(spark, [("Uncrawled.test", None, 1)], SEEDS_SCHEMA)
    classified_df = classify_urls(
        local_frame(spark, rows, PAGES_SCHEMA), [], FAST_TRUST_SETTINGS, seeds_df
    )
    assert sorted_rows(classified_df.select("page_id", "verdict")) == [
        (1, BLOCK),
        (2, ALLOW),
    ]


def test_tied_subdomains_share_reputation(spark):
    hosts = ["a.bad.test", "b.bad.test", "c.bad.test", "fine.test"]
    pages_df = local_frame(
        spark, [(1, f"http://{host}/", None) for host in hosts], PAGES_SCHEMA
    )
    rules = [UrlRule(BLOCK, host, "/") for host in hosts[:2]]
    classified_df = classify_urls(
        pages_df, rules, TrustSettings(steps=4, tie_subdomains=True)
    )
    assert [row.verdict for row in classified_df.orderBy("host").collect()] == [
        BLOCK
    ] * 3 + [ALLOW]


def test_scores_match_dense_pagerank_with_salted_hub(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    num_hosts = 1_500
    steps = 7
    edges = [
        *rng.integers(num_hosts, size=(900, 2)).tolist(),
        *([n, 0] for n in range(num_hosts)),
        [5, 0],
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(np.array(edges).T)] = 1
    np.fill_diagonal(adjacency, 0)
    seeds = rng.random((2, num_hosts)) * (rng.random((2, num_hosts)) < 0.1)
    seeds[1, 0] = 1

    links_df = local_frame(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source string, target string",
    )
    seeds_df = local_frame(spark, zip(map(str, range(num_hosts)), *seeds), SEEDS_SCHEMA)
    actual = np.zeros((2, num_hosts))
    for host, *scores in propagate_trust(
        links_df, seeds_df, TrustSettings(steps=steps)
    ).collect():
        actual[:, int(host)] = scores
    for graph, seed, scores in zip((adjacency, adjacency.T), seeds, actual):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = seed
        for _ in range(steps):
            expected = seed + 0.85 * expected @ transition_matrix
        assert scores == pytest.approx(expected)


def test_scores_converge_to_exact_solution_on_ring_graph(spark):
    num_hosts = 12
    settings = TrustSettings(damping=0.7, tolerance=1e-3)
    ring_edges = [(str(n), str((n + 1) % num_hosts)) for n in range(num_hosts)]
    links_df = local_frame(spark, ring_edges, "source string, target string")
    seeds_df = local_frame(
        spark, [("0", 1.0, 2.0), ("3", float("nan"), -1.0)], SEEDS_SCHEMA
    )
    actual = {
        int(host): scores
        for host, *scores in propagate_trust(links_df, seeds_df, settings).collect()
    }
    hops = np.arange(num_hosts)
    exact = np.array([0.7**hops, 2 * 0.7 ** (-hops % num_hosts)]) / (1 - 0.7**num_hosts)
    l1_error = np.abs(exact - np.array([actual[n] for n in hops]).T).sum(axis=1)
    assert (l1_error <= settings.tolerance * exact.sum(axis=1)).all()


def test_empty_input_returns_no_rows(spark):
    for settings in (FAST_TRUST_SETTINGS, TrustSettings()):
        assert (
            classify_urls(local_frame(spark, [], PAGES_SCHEMA), [], settings).count()
            == 0
        )


def test_job_classifies_every_page(spark, corpus_dir):
    classified_rows = jobs.url_verdicts(spark, corpus_dir).collect()
    assert sorted_rows(row[:1] for row in classified_rows) == sorted_rows(
        jobs.read(spark, corpus_dir, "pages").select("page_id")
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    for row in classified_rows:
        graph_verdict = (
            BLOCK if row.distrust - row.trust >= TrustSettings.block_margin else ALLOW
        )
        assert row.verdict == verdict_by_rule.get(row.rule, graph_verdict)
