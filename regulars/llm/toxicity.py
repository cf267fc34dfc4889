"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as a set of hashed words and word stems. Each term has a linear weight and
a short latent factor vector, and every pair of terms contributes the dot product of their vectors
(Rendle, "Factorization machines", 2010). This captures interactions that a linear model cannot,
such as an insult that is toxic only when it co-occurs with the mention of a group.

Spark takes a bounded sample of labelled texts and extracts their terms. The model is fitted on
these sparse rows, with a weight and factors for every term, since a term that is uninformative on
its own may be predictive in a pair. All documents are then scored in one pass without a shuffle.

A null or empty text scores the same as a text with no known terms. Null labels and labels without a
matching document are ignored; a text labelled more than once is deduplicated and treated as toxic
if any of its labels is toxic. Without labels, nothing is classified as toxic. Each row is scored
independently on its full text, so null or duplicate ids pass through. Empty input returns no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import corpus
from regulars.llm.batches import Batches, map_texts, iter_text_chunks
from regulars.llm.terms import TermHasher, hash_to_bucket
from regulars.sources import files
from regulars.sources.scratch import materialise, scratch_scope

THRESHOLD = 0.5
_BATCH_ROWS = 256
# Round scores, as the last bits of vectorised arithmetic can depend on a row's position in a batch.
_SCORE_DIGITS = 10


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters for the factorization machine.

    Training uses at most `max_training_rows` labelled texts, with all their terms. `sparsity` is
    the regularisation strength on absolute weights and factor norms, relative to the log-loss
    summed over texts. The `warm_up_terms` most informative terms are trained first for `steps`
    steps, then all terms are trained for another `steps` steps.
    """

    max_training_rows: int = 50_000
    warm_up_terms: int = 2_048
    bucket_bits: int = 21
    stem_lengths: tuple[int, ...] = (4, 5, 6)
    factors: int = 8
    sparsity: float = 1.0
    steps: int = 800
    learning_rate: float = 0.5
    seed: int = 42


class _SparseRows(NamedTuple):
    """Sparse binary features: each text's distinct terms, concatenated, and its term count."""

    terms: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the terms of each text."""
        sums = np.zeros((len(self.sizes), *values.shape[1:]))
        non_empty = self.sizes > 0
        offsets = (np.cumsum(self.sizes) - self.sizes)[non_empty]
        sums[non_empty] = np.add.reduceat(values.take(self.terms, axis=0), offsets)
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, plus a weight and factors per bucket in `terms`; other buckets are 0."""

    settings: FactorizationMachineSettings
    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: _SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and factor sum for each row of indices into `terms`."""
        adjusted_weights = self.weights - _squared_lengths(self.factors) / 2
        factor_sums = rows.sums(self.factors)
        logits = (
            self.bias + rows.sums(adjusted_weights) + _squared_lengths(factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def score(self, text: Column) -> Column:
        """Return the toxicity probability for a text column, which must not contain nulls."""

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = TermHasher()
            term_lookup = _slots(self.terms, self.settings)

            def predict_proba(texts: list[str]) -> np.ndarray:
                return self.forward(
                    _extract_term_features(hasher, texts, self.settings, term_lookup)
                )[0]

            for batch in batches:
                yield pa.array(map_texts(predict_proba, batch).round(_SCORE_DIGITS))

        return score_batches(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model settings and parameters to `folder` as JSON."""
        arrays = [
            array.tolist()
            for array in (self.terms, self.bias, self.weights, self.factors)
        ]
        files.write_json(
            spark, f"{folder}/machine.json", [asdict(self.settings), *arrays]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorizationMachine":
        """Load a model written by `save`."""
        settings, terms, bias, weights, factors = files.read_json(
            spark, f"{folder}/machine.json"
        )
        # Older models saved with a bounded vocabulary still contain this setting.
        settings.pop("max_terms", None)
        return cls(
            FactorizationMachineSettings(**settings),
            np.array(terms, np.int64),
            np.array(bias),
            np.array(weights, np.float32),
            np.array(factors, np.float32).reshape(len(terms), settings["factors"]),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
) -> FactorizationMachine:
    """Fit a model on the labelled documents. `labels` has columns `doc_id` and `toxic` (0 or 1)."""
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id")
        .limit(settings.max_training_rows)
    )
    labelled_docs = corpus.texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    with scratch_scope(docs.sparkSession):
        sample = materialise(
            labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")), "sample"
        )
        examples, example_labels = _collect_training_examples(sample, settings)
    return _train(examples, example_labels, settings)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return the `doc_id` and toxicity `score` of each document."""
    texts = corpus.texts(corpus.prepare_for_udf(docs))
    return texts.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return corpus.prepare_for_udf(docs).filter(
        model.score(corpus.sanitise_text()) < threshold
    )


def _squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _slots(terms: np.ndarray, settings: FactorizationMachineSettings) -> np.ndarray:
    """Build a lookup array from hash bucket to its index in `terms`, or -1 if absent."""
    term_lookup = np.full(1 << settings.bucket_bits, -1, np.int32)
    term_lookup[terms] = np.arange(len(terms))
    return term_lookup


def _extract_term_features(
    hasher: TermHasher,
    texts: list[str],
    settings: FactorizationMachineSettings,
    term_lookup: np.ndarray | None = None,
) -> _SparseRows:
    """Return the distinct hash buckets of each text's words and stems.

    If `term_lookup` is given, map the buckets to term indices and drop unknown terms.
    """
    words = hasher.words(texts, settings.stem_lengths)
    bits = settings.bucket_bits
    terms = hash_to_bucket(np.stack([words.hashes, *words.stems]), bits)
    if term_lookup is not None:
        terms = term_lookup.take(terms)
    pairs = np.sort((words.text << bits | terms)[terms >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return _SparseRows(
        pairs & ((1 << bits) - 1), np.bincount(pairs >> bits, minlength=len(texts))
    )


def _collect_training_examples(
    sample: DataFrame, settings: FactorizationMachineSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each text's hash buckets and label, ordered deterministically by text hash."""

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for chunk in iter_text_chunks(batches):
            terms, sizes = _extract_term_features(
                hasher, chunk["text"].to_pylist(), settings
            )
            terms_per_text = np.split(terms.astype(np.uint32), np.cumsum(sizes)[:-1])
            packed_terms = pa.array(
                (row.tobytes() for row in terms_per_text), pa.binary()
            )
            yield chunk.drop_columns("text").append_column("terms", packed_terms)

    corpus.limit_arrow_batch_size(sample.sparkSession)
    hashed_rows = sample.select(F.xxhash64("text").alias("draw"), "toxic", "text")
    lowest_hashes = (
        hashed_rows.select("draw").orderBy("draw").limit(settings.max_training_rows)
    )
    sampled_rows = hashed_rows.filter(
        F.col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0]
    )
    examples = sampled_rows.mapInArrow(
        extract_features, "draw bigint, toxic int, terms binary"
    )
    # Read partition by partition, so that the JVM never holds a second copy of all rows.
    sorted_rows = sorted(examples.toLocalIterator(prefetchPartitions=True))
    labels = np.array([row.toxic for row in sorted_rows], np.int32)
    return [np.frombuffer(row.terms, np.uint32) for row in sorted_rows], labels


def _train(
    examples: list[np.ndarray],
    labels: np.ndarray,
    settings: FactorizationMachineSettings,
) -> FactorizationMachine:
    """Fit the most informative terms first, then use them to warm-start a fit on all terms.

    From a cold start, rare terms would overfit texts that common terms can explain.
    """
    num_buckets = 1 << settings.bucket_bits
    counts = np.zeros((2, num_buckets), np.int32)
    text_length_sums = np.zeros(num_buckets)
    for row, label in zip(examples, labels):
        counts[label, row] += 1
        text_length_sums[row] += len(row)
    terms = np.flatnonzero(text_length_sums)
    counts = counts[:, terms]
    rng = np.random.default_rng(settings.seed)

    def init_model(vocabulary: np.ndarray, bias: np.ndarray) -> FactorizationMachine:
        factors = rng.normal(0, 0.01, (len(vocabulary), settings.factors)).astype(
            np.float32
        )
        return FactorizationMachine(
            settings, vocabulary, bias, np.zeros(len(vocabulary), np.float32), factors
        )

    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    top_terms = terms[_select_top_terms(counts, labels, settings.warm_up_terms)]
    initial_model = init_model(top_terms, np.array([math.log(prior / (1 - prior))]))
    is_top_term = _slots(top_terms, settings) >= 0
    warm_model = _run_adagrad(
        initial_model, [row[is_top_term[row]] for row in examples], labels, rng
    )

    full_model = init_model(terms, warm_model.bias)
    warm_indices = np.searchsorted(terms, warm_model.terms)
    full_model.weights[warm_indices] = warm_model.weights
    full_model.factors[warm_indices] += warm_model.factors
    # A text updates all its terms in the same direction, so terms in long texts need smaller steps.
    return _run_adagrad(
        full_model,
        examples,
        labels,
        rng,
        damping=text_length_sums[terms] / counts.sum(axis=0),
    )


def _select_top_terms(counts: np.ndarray, labels: np.ndarray, limit: int) -> np.ndarray:
    """Return indices of the terms whose class counts deviate most from the prior (G statistic)."""
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    observed = counts[:, candidates]
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    expected = observed.sum(axis=0) * (class_sizes + 1) / (class_sizes.sum() + 2)
    g_scores = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    return np.sort(candidates[np.argsort(-g_scores, kind="stable")[:limit]])


def _run_adagrad(
    initial_model: FactorizationMachine,
    examples: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
    damping: np.ndarray | float = 1,
) -> FactorizationMachine:
    """Minimise the log-loss with minibatch AdaGrad and prune terms that are regularised to zero."""
    settings = initial_model.settings
    terms = initial_model.terms
    if not len(terms):
        return initial_model
    batch_size = min(_BATCH_ROWS, len(labels))
    learning_rate = settings.learning_rate
    penalty = settings.sparsity * batch_size / len(labels)
    bias = _ProximalAdaGrad(initial_model.bias[:, None], learning_rate, penalty=0)
    weights = _ProximalAdaGrad(
        initial_model.weights[:, None], learning_rate, penalty, damping
    )
    factors = _ProximalAdaGrad(
        initial_model.factors, learning_rate / 5, penalty, damping
    )
    term_lookup = _slots(terms, settings)
    batch_lookup = np.zeros(len(terms), np.intp)
    bias_index = np.array([0])

    def build_model(indices: np.ndarray) -> FactorizationMachine:
        parameters = (
            bias.current(bias_index)[0],
            weights.current(indices)[:, 0],
            factors.current(indices),
        )
        return FactorizationMachine(settings, terms[indices], *parameters)

    for step in range(settings.steps):
        example_indices = rng.choice(len(labels), batch_size, replace=False)
        batch = [examples[i] for i in example_indices]
        term_indices = term_lookup.take(np.concatenate(batch))
        is_active = np.zeros(len(terms), bool)
        is_active[term_indices] = True
        active_indices = np.flatnonzero(is_active)
        batch_lookup[active_indices] = np.arange(len(active_indices))
        model, rows = build_model(active_indices), _SparseRows(
            batch_lookup.take(term_indices), np.array(list(map(len, batch)))
        )
        probabilities, factor_sums = model.forward(rows)
        errors = probabilities - labels[example_indices]
        grads = [
            np.bincount(rows.terms, e.repeat(rows.sizes))
            for e in (errors, *errors * factor_sums.T)
        ]
        weight_grad, interaction_grad = np.hsplit(
            np.stack(grads, axis=1, dtype=np.float32), [1]
        )
        # Zero factors get no gradient, so ramp up their penalty while interactions are learned.
        penalty_scale = min(1, 2 * step / settings.steps)
        factors.step(
            active_indices,
            model.factors,
            interaction_grad - weight_grad * model.factors,
            penalty_scale,
        )
        weights.step(active_indices, model.weights[:, None], weight_grad)
        bias.step(bias_index, model.bias[:, None], errors.sum().reshape(1, 1))
    model = build_model(np.arange(len(terms)))
    return build_model(np.flatnonzero((model.weights != 0) | model.factors.any(axis=1)))


class _ProximalAdaGrad:
    """AdaGrad with sparse row updates and a group lasso penalty on the L2 norm of each row.

    Regularisation is lazy: the penalty accumulated since a row's last update is applied when the
    row is read, so a step does no work for rows without a gradient.
    """

    def __init__(
        self,
        values: np.ndarray,
        learning_rate: float,
        penalty: float,
        damping: np.ndarray | float = 1,
    ):
        self._values = values
        self._rate = learning_rate
        self._penalty = penalty
        self._squares = np.ones(len(values)) * damping
        self._due, self._paid = 0.0, np.zeros(len(values))

    def current(self, indices: np.ndarray) -> np.ndarray:
        values = self._values.take(indices, axis=0)
        norms = np.sqrt(_squared_lengths(values), dtype=float)
        shrinkage = (
            (self._due - self._paid[indices])
            * self._rate
            / np.sqrt(self._squares[indices])
        )
        scale = np.maximum(norms - shrinkage, 0) / np.maximum(
            norms, np.finfo(float).tiny
        )
        return values * scale.astype(values.dtype)[:, None]

    def step(
        self,
        indices: np.ndarray,
        current_values: np.ndarray,
        gradient: np.ndarray,
        penalty_scale: float = 1,
    ) -> None:
        squared_grad_sums = self._squares[indices] + _squared_lengths(gradient)
        step_sizes = (self._rate / np.sqrt(squared_grad_sums)).astype(
            current_values.dtype
        )
        self._values[indices] = current_values - step_sizes[:, None] * gradient
        self._squares[indices], self._paid[indices] = squared_grad_sums, self._due
        self._due += self._penalty * penalty_scale
