"""All benchmark items and documents in this module are synthetic test data."""

import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regulars.llm import decontamination, jobs, latent_space
from regulars.llm.decontamination import (
    LeakSettings,
    common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from regulars.llm.terms import TermHasher, hash_to_bucket
from regulars.sources.local import local_frame
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def replace_every_nth_word(text, every):
    """Replace every nth word, starting at the second, with an out-of-vocabulary word."""
    words = text.split()
    replace_indices = range(1, len(words), every)
    return " ".join(
        f"new{i}" if i in replace_indices else word for i, word in enumerate(words)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5)))
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1
                if pattern_word == text_word
                else max(prev_row[i + 1], row[i])
            )
    assert common_subsequence(pattern, text) == row[-1]


def test_idf_counts_blocks_across_all_documents(spark):
    rows = [(1, "a " * 40 + "b"), (2, "A b b"), (3, "c")]
    weights = latent_space.compute_idf(create_documents_df(spark, rows))
    a, b, c = weights[
        hash_to_bucket(TermHasher().words(["a b c"]).hashes, latent_space.BUCKET_BITS)
    ]
    assert [a, b, c] == pytest.approx(np.log(9 / np.array([5, 3, 2])))


def test_randomised_svd_recovers_top_singular_subspace(spark):
    rng = np.random.default_rng(0)
    vocabulary = np.arange(1, 201, dtype=np.uint32)
    word_indices = np.array(
        [40 * (n % 5) + rng.integers(40, size=32) for n in range(600)]
    )
    terms = hash_to_bucket(vocabulary, latent_space.BUCKET_BITS)
    idf = np.zeros(1 << latent_space.BUCKET_BITS, np.float32)
    idf[terms] = rng.uniform(1, 2, len(terms))
    matrix = (
        np.array([np.bincount(row, minlength=len(terms)) for row in word_indices])
        * idf[terms]
    )
    exact_basis = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).Vh[:5]

    rows = [(vocabulary[row].tobytes(), 1.0) for row in word_indices]
    passages = local_frame(spark, rows, "words binary, weight double").repartition(4)
    basis = latent_space.randomised_svd(passages, terms, idf, rank=5, seed=1)
    assert np.linalg.svd(exact_basis @ basis).S == pytest.approx(1, abs=0.005)


@pytest.mark.parametrize("passages_per_block", [1_024, 300])
def test_detects_injected_items_without_false_positives(spark, passages_per_block):
    rng = random.Random(0)
    items = [generate_text(f"item {n}", rng.randint(12, 70)) for n in range(400)]
    variants = {
        "copied": lambda text: text,
        "restyled": lambda text: text.upper().replace(" ", ",\n"),
        "paraphrased": lambda text: replace_every_nth_word(text, every=5),
        "shuffled": lambda text: " ".join(sorted(text.split())),
        "quoted": lambda text: " ".join(text.split()[:5]),
        "absent": lambda text: "",
    }
    injected = [
        (variant, item)
        for variant in variants
        for item in rng.sample(range(len(items)), 100)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, rng.randrange(200))} {variants[variant](items[item])} {generate_text(-n, n % 50)}",
        )
        for n, (variant, item) in enumerate(injected)
    ]
    benchmark = local_frame(spark, enumerate(items), ITEMS_SCHEMA)
    leaks = find_leaks(
        create_documents_df(spark, rows),
        benchmark,
        LeakSettings(passages_per_block=passages_per_block),
    )
    matches = [(*injected[row.row_key.doc_id], row.item_id) for row in leaks.collect()]
    assert all(item == item_id for _, item, item_id in matches)
    counts = {
        variant: sum(matched_variant == variant for matched_variant, _, _ in matches)
        for variant in variants
    }
    assert counts.pop("paraphrased") >= 97
    assert counts == {
        "copied": 100,
        "restyled": 100,
        "shuffled": 0,
        "quoted": 0,
        "absent": 0,
    }


@pytest.mark.parametrize("paraphrased", [False, True])
def test_detects_short_item_with_high_document_frequency(spark, paraphrased):
    items = [generate_text(f"item {n}", 15) for n in range(40)]
    leaked_text = replace_every_nth_word(items[0], every=5) if paraphrased else items[0]

    def generate_rare_words(seed, num_words):
        return " ".join(f"{seed}x{i}" for i in range(num_words))

    rows = [
        (
            n,
            f"{generate_rare_words(n, 20 + n % 16)} {leaked_text * (n % 3 == 0)} {generate_rare_words(n, 20)}",
        )
        for n in range(900)
    ]
    expected = [
        (n, item_id)
        for n, text in rows
        for item_id, item in enumerate(items)
        if common_subsequence(item.split(), text.split()) >= 12
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        local_frame(spark, enumerate(items), ITEMS_SCHEMA),
    )
    actual = sorted_rows(leaks.select("row_key.doc_id", "item_id"))
    assert len(actual) == 300 and actual == sorted_rows(expected)


def test_scattered_common_words_do_not_match_short_item(spark):
    benchmark = local_frame(
        spark, [(1, "what is the name of a zork blip")], ITEMS_SCHEMA
    )
    common_words = "what is the name of a".split()
    rows = [
        (
            n,
            " ".join(
                f"{word} {generate_text(f'{word}{n}', 7)}" for word in common_words
            ),
        )
        for n in range(200)
    ]
    assert find_leaks(create_documents_df(spark, rows), benchmark).count() == 0


@pytest.mark.parametrize("passages_per_block", [1_024, 5])
def test_excerpt_overlap_is_independent_of_start_offset(spark, passages_per_block):
    items = {
        size: [f"item{size}word{i}" for i in range(size)] for size in (40, 59, 64, 130)
    }
    excerpts = [
        (item_id, words[start : start + length])
        for item_id, words in items.items()
        for length in (19, 24, 39)
        for start in range(len(words) - length + 1)
    ]
    rows = [
        (n, f"{generate_text(n, n % 37)} {' '.join(words)} {generate_text(-n, n % 23)}")
        for n, (_, words) in enumerate(excerpts)
    ]
    expected = [
        (n, item_id, min(1.0, len(words) / 32))
        for n, (item_id, words) in enumerate(excerpts)
        if len(words) >= 24
    ]
    benchmark = local_frame(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEMS_SCHEMA
    )
    leak_settings = LeakSettings(passages_per_block=passages_per_block)
    leaks = find_leaks(create_documents_df(spark, rows), benchmark, leak_settings)
    actual = sorted_rows(leaks.select("row_key.doc_id", "item_id", "overlap"))
    assert len(actual) == len(expected) and actual == sorted_rows(expected)


def test_blocks_per_pass_does_not_affect_detected_leaks(spark):
    items = [generate_text(f"item {n}", 40) for n in range(30)]
    rows = [
        (n, f"{generate_text(n, 50)} {item * (n % 2)}") for n, item in enumerate(items)
    ]
    docs = create_documents_df(spark, rows)
    benchmark = local_frame(spark, enumerate(items), ITEMS_SCHEMA)
    for blocks_per_pass, expected_passes in ((2, 2), (8, 1)):
        leak_settings = LeakSettings(
            passages_per_block=20, blocks_per_pass=blocks_per_pass
        )
        with mock.patch.object(
            decontamination, "_search", wraps=decontamination._search
        ) as search_spy:
            leaks = find_leaks(docs, benchmark, leak_settings).select(
                "row_key.doc_id", "item_id"
            )
        assert (
            sorted_rows(leaks) == sorted_rows((n, n) for n in range(1, 30, 2))
            and search_spy.call_count == expected_passes
        )


def test_loose_paraphrase_is_flagged_only_with_its_answer(spark):
    question = generate_text("question", 30)
    benchmark = local_frame(
        spark, [(7, question, "Forty two")], f"{ITEMS_SCHEMA}, solution string"
    )
    paraphrase = replace_every_nth_word(question, every=3)
    rows = [
        (1, f"{paraphrase}? It is forty-two."),
        (2, f"{paraphrase}? Nobody knows."),
        (3, "forty two"),
    ]
    docs = create_documents_df(
        spark, rows + [(n, generate_text(n, 50)) for n in range(10, 200)]
    )
    flagged = flag_contaminated(docs, benchmark, LeakSettings(answer_column="solution"))
    assert sorted_rows(
        flagged.filter("contaminated").select("doc_id", "item_id", "answer_found")
    ) == [(1, 7, True)]


def test_short_items_are_matched_exactly_or_reported_as_skipped(spark, caplog):
    question = generate_text("question", 7)
    answer = generate_text("answer", 20)
    unanswered_question = generate_text("riddle", 5)
    items = [
        (1, question, answer),
        (2, unanswered_question, None),
        (3, "zork", "blip"),
        (4, None, "elfs and orcs"),
        (5, "zork", None),
        (6, "?", ""),
    ]
    benchmark = local_frame(spark, items, f"{ITEMS_SCHEMA}, solution string")
    cases = [
        (f"{question.upper()}? {answer}", 1),
        (f"{question} {generate_text('working', 300)} {answer}", 1),
        (unanswered_question, 2),
        ("Zork: blip", 3),
        ("elfs and orcs", 4),
        (question, None),
        (answer, None),
        (f"{replace_every_nth_word(question, every=7)} {answer}", None),
        (unanswered_question.replace(" ", " new ", 1), None),
        ("zork", None),
    ] * 16
    rows = [
        (n, f"{generate_text(n, n // 10)} {text} {generate_text(-n, 40)}")
        for n, (text, _) in enumerate(cases)
    ]
    leak_settings = LeakSettings(answer_column="solution")
    leaks = find_leaks(create_documents_df(spark, rows), benchmark, leak_settings)
    actual = sorted_rows(leaks.select("row_key.doc_id", "item_id"))
    assert len(actual) == 80
    assert actual == sorted_rows(
        (n, item_id) for n, (_, item_id) in enumerate(cases) if item_id
    )
    assert sorted_rows(decontamination.skipped_items(benchmark, leak_settings)) == [
        (5,),
        (6,),
    ]
    assert "2 benchmark items are too short" in caplog.text


def test_handles_edge_cases_and_detects_leak_at_end_of_long_text(spark):
    item = generate_text("item", 25)
    contaminated_rows = [
        (50, item),
        (None, item),
        (99, f"{generate_text('before', 50_000)} {item}"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, edge_case_rows() + contaminated_rows)
    )
    items = [
        (5, item),
        (5, item),
        (4, item),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text("x", 20)),
    ]
    benchmark = with_clashing_columns(local_frame(spark, items, ITEMS_SCHEMA))
    flagged = flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_id"
    )
    expected = [(row[0], False, None) for row in edge_case_rows()] + [
        (row[0], True, 4) for row in contaminated_rows
    ]
    assert sorted_rows(flagged) == sorted_rows(expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted_rows(
        clean_df.select("doc_id", "text")
    ) == sorted_rows(edge_case_rows())


def test_empty_tables(spark):
    benchmark = local_frame(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    docs = create_documents_df(spark, [(1, "a")])
    assert flag_contaminated(create_documents_df(spark, []), benchmark).count() == 0
    assert sorted_rows(
        flag_contaminated(docs, benchmark.limit(0)).select("contaminated")
    ) == [(False,)]


def test_job_matches_brute_force(spark, corpus_dir):
    def read_normalised_texts(table):
        rows = jobs.read(spark, corpus_dir, table).collect()
        return {row[0]: re.sub(r"[\W_]+", " ", f" {row.text.lower()} ") for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected = {
        n: any(item in text for item in items)
        for n, text in read_normalised_texts("documents").items()
    }
    flagged = jobs.benchmark_contamination(spark, corpus_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(flagged.collect()) == expected


def test_latent_space_is_fitted_on_all_document_passages(spark):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(12)]
    items = [" ".join(rng.choices(vocabulary, k=10)) for _ in range(40)]
    texts = [
        [
            *rng.choices(vocabulary[: 2 + n % 7], k=n % 9),
            *(f"w{n}x{i}" for i in range(n % 50)),
        ]
        for n in range(900)
    ]
    docs = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    with mock.patch.object(
        decontamination, "_search", wraps=decontamination._search
    ) as search_spy:
        find_leaks(
            docs,
            local_frame(spark, enumerate(items), ITEMS_SCHEMA),
            LeakSettings(rank=3),
        )
    _, (space,), idf, _ = search_spy.call_args.args
    hasher = TermHasher()

    def compute_mean_gram(passages):
        rows = []
        for words in passages:
            buckets = hash_to_bucket(
                hasher.words([" ".join(words)]).hashes, latent_space.BUCKET_BITS
            )
            terms, counts = np.unique(buckets, return_counts=True)
            tfidf = counts * idf[terms]
            rows.append(
                (space.terms[:, None] == terms) @ tfidf / (np.linalg.norm(tfidf) or 1)
            )
        return np.transpose(rows) @ rows / len(rows)

    passages = [
        words[i : i + 32]
        for words in texts
        for i in range(0, max(1, len(words) - 16), 16)
    ]
    exact_basis = np.linalg.eigh(
        compute_mean_gram(map(str.split, items)) + compute_mean_gram(passages)
    )[1][:, -3:]
    basis = space.term_vectors[:-1] / idf[space.terms, None].clip(1e-9)
    assert np.allclose(basis @ basis.T, exact_basis @ exact_basis.T, atol=1e-4)
