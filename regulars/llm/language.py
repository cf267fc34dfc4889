"""Language identification using a string kernel, Nystrom landmarks and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised by the geometric mean of their individual counts (Ionescu, Popescu and
Cahill, "String kernels for native language identification", 2016). N-grams are hashed, so a batch
of kernel values is one matrix product. Tasks accumulate the normal equations over the training
texts, and one linear system with a row per landmark gives a one-vs-rest regression per language.

Texts that are null or contain no letters are labelled `und` with score 0, as are all texts if there
was no usable training data. Training ignores such texts and null labels, and deduplicates the rest.
Ties go to the first language in code point order. Each row is scored independently on its full
text, so null or duplicate ids pass through. An empty table returns no rows.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.errors import DataCheckError
from regulars.llm import corpus
from regulars.llm.batches import Batches, sum_over_tasks, iter_text_chunks
from regulars.llm.terms import TermHasher, hash_to_bucket
from regulars.sources import files
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise, scratch_scope

UNDETERMINED = "und"


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters; the `max_training_rows` and `landmarks` caps are split evenly by language."""

    longest_ngram: int = 4
    bucket_bits: int = 15
    landmarks: int = 384
    ridge: float = 0.01
    max_training_rows: int = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Scoring needs only `weights`: landmark spectra times coefficients."""

    settings: KernelSettings
    languages: list[str]
    weights: np.ndarray

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the settings, languages and weights as JSON."""
        payload = [asdict(self.settings), self.languages, self.weights.tolist()]
        files.write_json(spark, f"{model_dir}/languages.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a model written by `save`."""
        settings, languages, weights = files.read_json(
            spark, f"{model_dir}/languages.json"
        )
        return cls(KernelSettings(**settings), languages, np.array(weights, np.float32))


def fit_language_classifier(
    labelled_df: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a language classifier on the `text` and `lang` columns of labelled rows."""
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select("lang", corpus.sanitise_text().alias("text"))
    distinct_texts = F.count_distinct(F.xxhash64("text"))
    counts = sorted(
        valid_df.groupBy("lang").agg(distinct_texts).take(settings.landmarks + 1)
    )
    if len(counts) > min(settings.landmarks, settings.max_training_rows):
        raise DataCheckError("there are more languages than landmarks or training rows")
    if not counts:
        return LanguageModel(
            settings, [UNDETERMINED], np.zeros((1 << settings.bucket_bits, 1), "f4")
        )
    with scratch_scope(labelled_df.sparkSession):
        sample = _balanced_sample(
            valid_df, counts, settings.max_training_rows // len(counts)
        )
        landmarks = sample.filter(F.col("nth") <= settings.landmarks // len(counts))
        weights = _solve_kernel_ridge(
            corpus.prepare_for_udf(sample),
            _packed_spectra(landmarks, settings),
            len(counts),
            settings,
        )
    return LanguageModel(settings, [language for language, _ in counts], weights)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its regression `score`, clipped to [0, 1], per document."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    settings = model.settings
    languages = np.array(model.languages, object)

    def predict_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for chunk in iter_text_chunks(batches):
            presence = _ngram_presence(hasher, chunk["text"].to_pylist(), settings)
            scores = _kernel_product(presence, broadcast_weights.value)
            has_letter = chunk["lettered"].to_numpy(zero_copy_only=False)
            labels = np.where(
                has_letter, languages[scores.argmax(axis=1)], UNDETERMINED
            )
            score = scores.max(axis=1).clip(0, 1).astype(np.float64) * has_letter
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": labels, "score": score}
            )

    texts_df = corpus.texts(corpus.prepare_for_udf(docs)).withColumn(
        "lettered", _has_letter()
    )
    return texts_df.mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_presence(
    hasher: TermHasher, texts: list[str], settings: KernelSettings
) -> np.ndarray:
    """Return a boolean matrix of the n-gram hash buckets present in each text."""
    presence = np.zeros((len(texts), 1 << settings.bucket_bits), bool)
    for text_indices, hashes in hasher.ngrams(texts, settings.longest_ngram):
        presence.put(
            text_indices << settings.bucket_bits
            | hash_to_bucket(hashes, settings.bucket_bits),
            True,
        )
    return presence


def _lengths(presence: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(np.packbits(presence, axis=1)).sum(axis=1, keepdims=True)
    return np.sqrt(np.maximum(counts, 1), dtype=np.float32)


def _kernel_product(presence: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return presence.astype(np.float32) @ columns / _lengths(presence)


def _balanced_sample(valid_df: DataFrame, counts: list, quota: int) -> DataFrame:
    """Sample the `quota` distinct texts with the lowest hashes per language, ranked by `nth`.

    A hash threshold first downsamples each language to slightly more than its quota, so only about
    that many texts are shuffled and ranked.
    """
    padded_quota = quota + 6 * quota**0.5 + 20
    fractions = [
        (lang, label, padded_quota / count)
        for label, (lang, count) in enumerate(counts)
    ]
    fractions = local_frame(
        valid_df.sparkSession, fractions, "lang string, label int, share double"
    )
    downsampled = (
        valid_df.join(F.broadcast(fractions), "lang")
        .withColumn("draw", F.expr("shiftrightunsigned(xxhash64(text), 1)"))
        .filter("draw < share * pow(2, 63)")
        .select("label", "draw", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return materialise(
        downsampled.withColumn("nth", rank).filter(F.col("nth") <= quota), "sample"
    )


def _packed_spectra(landmarks: DataFrame, settings: KernelSettings) -> np.ndarray:
    def pack_spectra(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for chunk in iter_text_chunks(batches):
            packed = np.packbits(
                _ngram_presence(hasher, chunk["text"].to_pylist(), settings), axis=1
            )
            yield pa.record_batch({"spectrum": [row.tobytes() for row in packed]})

    spectra = sorted(
        landmarks.select("text").mapInArrow(pack_spectra, "spectrum binary").collect()
    )
    return np.stack([np.frombuffer(spectrum, np.uint8) for (spectrum,) in spectra])


def _unpack_normalised_columns(packed: np.ndarray) -> np.ndarray:
    presence = np.unpackbits(packed, axis=1)
    return (presence / _lengths(presence)).T


def _solve_kernel_ridge(
    sample: DataFrame,
    packed_landmarks: np.ndarray,
    num_classes: int,
    settings: KernelSettings,
) -> np.ndarray:
    """Minimise `|Ka - Y|^2 + ridge * a'La` for text-landmark kernel K and landmark Gram matrix L."""
    size = len(packed_landmarks)
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(packed_landmarks)

    def sum_normal_equations(batches: Batches) -> np.ndarray:
        hasher = TermHasher()
        landmarks = _unpack_normalised_columns(broadcast_landmarks.value)
        total = np.zeros((size, size + num_classes))
        for chunk in iter_text_chunks(batches):
            presence = _ngram_presence(hasher, chunk["text"].to_pylist(), settings)
            kernel = _kernel_product(presence, landmarks).astype(np.float64)
            total += kernel.T @ np.hstack(
                [kernel, np.eye(num_classes)[chunk["label"].to_numpy()]]
            )
        return total

    sums = sum_over_tasks(
        sample.select("label", "text"), sum_normal_equations, (size, size + num_classes)
    )
    landmarks = _unpack_normalised_columns(packed_landmarks)
    system = sums[:, :size] + settings.ridge * (landmarks.T @ landmarks)
    coefficients = np.linalg.lstsq(system, sums[:, size:], rcond=1e-10)[0]
    return landmarks @ coefficients.astype(np.float32)
