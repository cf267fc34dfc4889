"""Tests for the toxicity and language classifiers. All labelled texts are synthetic."""

import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.llm import corpus, jobs
from regulars.llm.language import (
    KernelSettings,
    fit_language_classifier,
    predict_languages,
)
from regulars.llm.terms import TermHasher
from regulars.llm.toxicity import (
    FactorizationMachineSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from regulars.sources.local import local_frame
from tests.llm.samples import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LANGUAGE_SAMPLES_SCHEMA = "lang string, text string"


def compute_accuracy(spark, model, rows):
    scores = dict(
        score_toxicity(
            create_documents_df(spark, [row[:2] for row in rows]), model
        ).collect()
    )
    return np.mean([(scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in rows])


def fit_toxicity_model(spark, rows, settings=FactorizationMachineSettings()):
    labels = local_frame(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    return fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]), labels, settings
    )


def test_word_hashes_ignore_case_punctuation_and_context():
    words = TermHasher().words(
        ["Élan, “élans”", "", "x\u00a0ÉLAN日本 हिन्दी"], stem_lengths=[4]
    )
    assert words.text.tolist() == [0, 0, 2, 2, 2, 2, 2]
    assert words.hashes[0] == words.hashes[3] == words.stems[0][1]
    assert len(set(words.hashes)) == 6


def test_learns_term_interactions_when_no_single_term_is_predictive(spark):
    rng, rows = random.Random(0), []
    for n in range(1_500):
        insult, group = rng.randrange(2), rng.randrange(2)
        text = f"{generate_text(n, 6)} {['zork', 'blip'][insult]} {generate_text(-n, 6)} {['elfs', 'orcs'][group]}"
        rows.append((n, text, int(insult == group)))
    model = fit_toxicity_model(spark, rows[:1_200])
    assert compute_accuracy(spark, model, rows[1_200:]) > 0.97
    assert (
        compute_accuracy(spark, replace(model, factors=0 * model.factors), rows[1_200:])
        < 0.8
    )


def test_learns_interaction_among_many_individually_predictive_terms(spark):
    rows = []
    for n in range(4_000):
        insult, group = n % 2, n // 2 % 2
        text = f"{generate_text(n, 6)} {['zork', 'blip'][insult]} {['elfs', 'orcs'][group]}"
        rows.append((n, text, int(insult == group)))
    distractor_rows = [
        (10_000 + n, f"{n // 2:04d} {generate_text(n, 2)}", n // 2 % 2)
        for n in range(5_000)
    ]
    assert (
        compute_accuracy(
            spark,
            fit_toxicity_model(spark, rows[:3_600] + distractor_rows),
            rows[3_600:],
        )
        > 0.97
    )


def test_scores_edge_cases_and_detects_toxic_word_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 30) + " zork" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(100, 900)
    ]
    labelled_edge_cases = [
        (doc_id, text, None if doc_id == 3 else 0) for doc_id, text in edge_case_rows()
    ]
    model = fit_toxicity_model(spark, rows + labelled_edge_cases)
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*edge_case_rows(), (99, generate_text("long", 60_000) + " Zork!")]
        )
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted_rows(non_toxic_df.select("doc_id", "text")) == sorted_rows(
        edge_case_rows()
    )
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", 0), (2, "a c", 0)], [(1, None, None)]]
)
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    assert (
        compute_accuracy(
            spark,
            fit_toxicity_model(spark, rows),
            [(1, "a b", 0), (2, None, 0), (3, "zork", 0)],
        )
        == 1
    )


def test_toxicity_fit_is_invariant_to_row_order_and_duplicates(spark):
    rows = [(n, generate_text(n, 9) + " zork" * (n % 2), n % 2) for n in range(300)]
    settings = FactorizationMachineSettings(max_training_rows=100, steps=50)
    model = fit_toxicity_model(spark, rows, settings)
    reordered_model = fit_toxicity_model(spark, rows[::-1] + rows, settings)
    assert (
        np.array_equal(model.weights, reordered_model.weights) and model.weights.any()
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = jobs.read(spark, data_dir, "labels")
    scored = jobs.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out]
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.01


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    training_rows = [
        ("aa", "abab baba"),
        ("aa", "aabb"),
        ("xy", "xyxy yx"),
        ("xy", "axy"),
        ("zz", "zz z"),
    ]
    query_texts = ["bab", "xxyy a", "zzz ab"]

    def extract_ngrams(text):
        padded = f"  {text}  "
        return {padded[i : i + n] for i in range(len(text) + 2) for n in (1, 2, 3)}

    def compute_kernel(texts):
        training_ngrams = [extract_ngrams(text) for _, text in training_rows]
        return np.array(
            [
                [len(a & b) / math.sqrt(len(a) * len(b)) for b in training_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    targets = np.array(
        [[lang == label for label in ("aa", "xy", "zz")] for lang, _ in training_rows],
        float,
    )
    gram = compute_kernel(text for _, text in training_rows)
    expected = compute_kernel(query_texts) @ np.linalg.solve(
        gram + 0.1 * np.eye(len(gram)), targets
    )

    settings = KernelSettings(longest_ngram=3, bucket_bits=18, ridge=0.1)
    model = fit_language_classifier(
        local_frame(spark, training_rows * 2, LANGUAGE_SAMPLES_SCHEMA), settings
    )
    predictions = (
        predict_languages(create_documents_df(spark, enumerate(query_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        model.languages[i] for i in expected.argmax(1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=1e-4
    )


def test_predicts_language_or_undetermined_for_edge_cases(spark):
    training_rows = [("kl", text) for _, text in edge_case_rows()] + [
        (None, "abc"),
        ("no", "123"),
        ("no", None),
    ]
    model = fit_language_classifier(
        with_clashing_columns(
            local_frame(spark, training_rows, LANGUAGE_SAMPLES_SCHEMA)
        )
    )
    docs = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    predictions = predict_languages(docs, model).collect()
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in edge_case_rows()
    ]
    assert sorted_rows(row[:2] for row in predictions) == sorted_rows(
        (n, "kl" if has_letters else "und") for n, has_letters in letter_flags
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert predict_languages(create_documents_df(spark, []), model).count() == 0

    untrained_predictions = predict_languages(
        docs, fit_language_classifier(local_frame(spark, [], LANGUAGE_SAMPLES_SCHEMA))
    )
    assert sorted_rows(untrained_predictions.drop("doc_id").distinct()) == [
        ("und", 0.0)
    ]


def test_sampling_retains_rare_language(spark):
    training_rows = [("kl", generate_text(n, 20)) for n in range(2_000)] + [
        ("ru", "привет мир"),
        ("ru", "мир да"),
    ]
    model = fit_language_classifier(
        local_frame(spark, training_rows, LANGUAGE_SAMPLES_SCHEMA),
        KernelSettings(landmarks=20, max_training_rows=100),
    )
    predictions = predict_languages(
        create_documents_df(spark, [(1, "да привет"), (2, generate_text("new", 9))]),
        model,
    )
    assert sorted_rows(predictions.drop("score")) == [(1, "ru"), (2, "kl")]


def test_save_and_load_preserves_predictions(spark, tmp_path):
    rows = [(n, generate_text(n, 9) + " zork" * (n % 2), n % 2) for n in range(100)]
    language_samples = local_frame(
        spark, [(str(toxic), text) for _, text, toxic in rows], LANGUAGE_SAMPLES_SCHEMA
    )
    docs = create_documents_df(spark, [row[:2] for row in rows])
    models = {
        score_toxicity: fit_toxicity_model(spark, rows),
        predict_languages: fit_language_classifier(language_samples),
    }
    for predict, model in models.items():
        model.save(spark, str(tmp_path))
        assert sorted_rows(
            predict(docs, type(model).load(spark, str(tmp_path)))
        ) == sorted_rows(predict(docs, model))


def test_predicts_languages_of_held_out_documents(spark, corpus_dir):
    docs = jobs.read(spark, corpus_dir, "documents")
    predictions = (
        jobs.document_languages(spark, corpus_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    label_overrides = [
        ("documents", "lang", (3, 1), "xx"),
        ("labels", "toxic", (5, 0), 1),
    ]
    for table, column, fold, wrong_label in label_overrides:
        corrupted_column = F.when(corpus.in_fold(*fold), wrong_label).otherwise(
            F.col(column)
        )
        jobs.read(spark, corpus_dir, table).withColumn(
            column, corrupted_column
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.toxicity_scores, jobs.document_languages):
        before, after = (
            dict(job(spark, data_dir).select("doc_id", "score").collect())
            for data_dir in (corpus_dir, tmp_path)
        )
        assert after == pytest.approx(before, abs=1e-4)
