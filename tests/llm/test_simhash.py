import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from regulars.llm import jobs
from regulars.llm.simhash import (
    SimHashSettings,
    build_similarity_edges,
    drop_near_copies,
    find_near_duplicates,
)
from regulars.operators.components import connected_components
from regulars.sources.local import local_frame
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def expected_report(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = all_pairs_components(fingerprints)
    labelled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_id_by_label = {
        label: doc_id for doc_id, label in sorted(labelled_ids, reverse=True)
    }
    cluster_sizes = Counter(labels)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_label.get(label),
            cluster_sizes[label],
        )
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    base_text = generate_text("base", 800)
    rows = [
        *edge_case_rows(),
        *((100 + n, f"{base_text} {generate_text(n, n % 4)}") for n in range(40)),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    expected = expected_report(rows)
    assert sorted_rows(find_near_duplicates(docs)) == sorted_rows(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id, _ in expected
                if canonical_id == 100
            }
        )
        > 1
    )

    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id, _ in expected
        if doc_id == canonical_id
    }
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id, _ in canonical_rows
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(bucket_limit=64),
        SimHashSettings(max_distance=1),
        SimHashSettings(),
    ],
)
def test_components_match_brute_force_for_skewed_buckets_and_chains(spark, settings):
    rng, values = random.Random(1), set()
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    for _ in range(1_500):
        values.add(
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        )
    for _ in range(150):
        chain_value = rng.getrandbits(64)
        for _ in range(5):
            chain_value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            values.add(chain_value)
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    labels = all_pairs_components(
        [value % 2**64 for value in signed], settings.max_distance
    )

    fingerprints = local_frame(spark, zip(signed), "fingerprint bigint")
    components = dict(
        connected_components(build_similarity_edges(fingerprints, settings)).collect()
    )
    assert [components.get(value, value) for value in signed] == [
        signed[label] for label in labels
    ]


def test_salting_skewed_group_preserves_result(spark, no_broadcasts):
    rows = [(n, generate_text(n if n % 3 == 0 else "hot", 12)) for n in range(1_500)]
    assert sorted_rows(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == sorted_rows(expected_report(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, corpus_dir):
    rows = jobs.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert sorted_rows(jobs.near_duplicates(spark, corpus_dir)) == sorted_rows(
        expected_report(rows)
    )
