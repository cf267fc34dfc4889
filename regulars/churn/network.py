"""A feed-forward network on the log-scaled numeric features, trained by parameter averaging.

In each pass every partition runs one epoch of mini-batch Adam over its own users, starting from the
shared weights and moments, and the results are averaged. All networks in a search or
cross-validation are trained in the same pass over the data. MLlib's perceptron has no dropout or
Adam, and its default solver ignores the learning rate.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from regulars.churn.augmentation import augment_training_set
from regulars.churn.inputs import (
    DECISION_THRESHOLD,
    LOG_SCALED_FEATURES,
    NO_HOLDOUT,
    NUMERIC_FEATURES,
    TrainingSide,
)
from regulars.functions.matrices import apply_in_chunks, map_rows, to_double_array
from regulars.operators.blocks import Blocks
from regulars.operators.checks import require_finite
from regulars.operators.scaling import Scaler, fit_standard_scalers, scaler_input_sql
from regulars.sources import files

log = logging.getLogger(__name__)

_UNSCALED_FEATURE_EXPRS = [
    scaler_input_sql(name, LOG_SCALED_FEATURES) for name in NUMERIC_FEATURES
]
# Training is expensive per row, so small partitions are worth the overhead.
_TASK_GRAIN = 300
# Adam's exponential decay rates for the first and second moment estimates.
_BETA1, _BETA2 = 0.9, 0.999
_MIN_STEPS_PER_EPOCH = 8
_MAX_BATCH_ROWS = 1024
_DRAWS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class NetSettings:
    """Layer sizes, training hyperparameters and decision threshold."""

    hidden1: int = 64
    hidden2: int = 32
    hidden3: int = 16
    epochs: int = 20
    learning_rate: float = 0.005
    dropout: float = 0.1
    threshold: float = DECISION_THRESHOLD
    # Number of synthetic training samples per real customer.
    synthetic_factor: int = 0

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's weight matrix, whose last row is the bias."""
        sizes = [len(NUMERIC_FEATURES), self.hidden1, self.hidden2, self.hidden3, 1]
        return [(inputs + 1, outputs) for inputs, outputs in zip(sizes, sizes[1:])]


@dataclass(frozen=True)
class NetModel:
    """A network with its scaler and the mean training loss of each completed epoch."""

    settings: NetSettings
    scaler: Scaler
    weights: np.ndarray
    losses: list[float]

    inputs = used_inputs = NUMERIC_FEATURES

    @property
    def threshold(self) -> float:
        """The probability above which a customer is classified as churned."""
        return self.settings.threshold

    def score(self, customers: DataFrame, column: str) -> DataFrame:
        """Add each customer's churn probability as `column`."""
        return customers.withColumn(column, net_probabilities([self])[0])

    def standardise(self, log_features: np.ndarray) -> np.ndarray:
        """Standardise log-scaled features. When scoring, undefined logarithms are mean-imputed."""
        centres = np.array(
            [self.scaler.centres[name] for name in NUMERIC_FEATURES], dtype=float
        )
        scales = np.array([self.scaler.scales[name] for name in NUMERIC_FEATURES])
        scaled = log_features - centres
        scaled /= scales
        return (
            scaled if np.isfinite(scaled).all() else np.nan_to_num(scaled, copy=False)
        )

    def predict(self, log_features: np.ndarray) -> np.ndarray:
        """Return churn probabilities for a matrix of log-scaled features."""
        *hidden_layers, output_layer = _unflatten_weights(self.weights, self.settings)

        def compute_logits(activation: np.ndarray) -> np.ndarray:
            for layer in hidden_layers:
                activation = np.maximum(activation @ layer[:-1] + layer[-1], 0)
            return activation @ output_layer[:-1] + output_layer[-1]

        if not len(log_features):
            return np.empty(0)
        # Rounding removes floating-point noise that depends on a row's position in its batch.
        return (
            _sigmoid(apply_in_chunks(compute_logits, self.standardise(log_features)))
            .ravel()
            .round(10)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write settings, scaler, weights and training losses."""
        payload = {**asdict(self), "weights": self.weights.tolist()}
        files.write_json(spark, f"{folder}/net.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NetModel":
        """Load a model written by `save`."""
        payload = files.read_json(spark, f"{folder}/net.json")
        settings = NetSettings(**payload["settings"])
        scaler = Scaler(**payload["scaler"])
        return cls(settings, scaler, np.array(payload["weights"]), payload["losses"])


def net_probabilities(nets: Sequence[NetModel]) -> Column:
    """Return an array column with the churn probability from each network."""

    def predict(log_features: np.ndarray) -> np.ndarray:
        return np.column_stack([net.predict(log_features) for net in nets])

    return map_rows(predict, to_double_array(_UNSCALED_FEATURE_EXPRS))


def fit_net(side: TrainingSide, settings: NetSettings, seed: int) -> NetModel:
    """Fit one network on the full training set."""
    (net,) = fit_nets(side, [(settings, NO_HOLDOUT)], seed)
    log.info("training loss by epoch: %s", [round(loss, 4) for loss in net.losses])
    return net


def fit_nets(
    side: TrainingSide, requests: Sequence[tuple[NetSettings, int]], seed: int
) -> list[NetModel]:
    """Fit a network per (settings, holdout fold) pair. All must share one `synthetic_factor`."""
    *_, final_nets = fit_nets_by_epoch(side, requests, seed)
    return final_nets


def fit_nets_by_epoch(
    side: TrainingSide, requests: Sequence[tuple[NetSettings, int]], seed: int
) -> Iterator[list[NetModel]]:
    """Like `fit_nets`, but yield the networks after every epoch.

    The checkpoint after N epochs is equivalent to a network configured to train for only N epochs.
    """
    require_finite(
        side.rows.selectExpr(*_UNSCALED_FEATURE_EXPRS).toDF(*NUMERIC_FEATURES),
        NUMERIC_FEATURES,
    )
    holdout_folds = [fold for _, fold in requests]
    scalers = _fit_scalers_by_holdout(side, sorted(set(holdout_folds)))
    nets = [
        NetModel(settings, scalers[fold], _init_weights(settings, seed), [])
        for settings, fold in requests
    ]
    (synthetic_factor,) = {settings.synthetic_factor for settings, _ in requests}
    side = augment_training_set(side, synthetic_factor, seed)
    column_exprs = ["part", "churn", *_UNSCALED_FEATURE_EXPRS]
    moments = [np.zeros((2, len(net.weights)), np.float32) for net in nets]
    with Blocks(side.rows, "user_id", column_exprs, side.size, _TASK_GRAIN) as blocks:
        for epoch in range(max(net.settings.epochs for net in nets)):
            active_indices = [
                i for i, net in enumerate(nets) if epoch < net.settings.epochs
            ]
            fits = [(nets[i], moments[i], holdout_folds[i]) for i in active_indices]
            sums = blocks.total(partial(_train_block, fits, seed))
            for i, (net, *_) in zip(active_indices, fits):
                (num_examples, loss), state, sums = np.split(
                    sums, [2, 2 + 3 * len(net.weights)]
                )
                state = state.reshape(3, -1) / num_examples
                nets[i] = replace(
                    net,
                    weights=state[0],
                    losses=[*net.losses, float(loss / num_examples)],
                )
                moments[i] = state[1:].astype(np.float32)
            yield list(nets)


def _fit_scalers_by_holdout(
    side: TrainingSide, holdout_folds: list[int]
) -> dict[int, Scaler]:
    """Fit one scaler per holdout fold, on the training users outside that fold."""
    for fold in holdout_folds:
        side.require_both_classes(fold)
    scalers = fit_standard_scalers(
        side.rows, "part", NUMERIC_FEATURES, LOG_SCALED_FEATURES, holdout_folds
    )
    return {fold: scaler.rounded() for fold, scaler in scalers.items()}


def _unflatten_weights(weights: np.ndarray, settings: NetSettings) -> list[np.ndarray]:
    """Return each layer's weight matrix as a view of the flat vector."""
    ends = np.cumsum([rows * columns for rows, columns in settings.shapes])
    return [
        flat_layer.reshape(shape)
        for flat_layer, shape in zip(np.split(weights, ends), settings.shapes)
    ]


def _init_weights(settings: NetSettings, seed: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    layers = [
        random.normal(0, rows**-0.5, rows * units) for rows, units in settings.shapes
    ]
    return np.concatenate(layers)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _batch_size(rows: int) -> int:
    return min(rows // _MIN_STEPS_PER_EPOCH + 1, _MAX_BATCH_ROWS)


@dataclass
class _DropoutMaskReader:
    """Reads precomputed dropout masks from `bits`, at the offsets `_short_draws` would use."""

    bits: np.ndarray
    position: int

    def take(self, count: int) -> np.ndarray:
        byte_offset, bit_offset = divmod(self.position, 8)
        self.position += count + count % 2
        return np.unpackbits(self.bits[byte_offset:], count=bit_offset + count)[
            bit_offset:
        ].view(bool)


class _SharedDropoutMasks:
    """One epoch's dropout masks, generated once for all networks with the same seed.

    Each network first shuffles its own users, so each resumes the stream at a different offset.
    """

    def __init__(self, seed: tuple[int, ...], dropout: float, rows: int, units: int):
        # A shuffle consumes under two 32-bit values per row on average; this leaves room for four.
        prefix_length = 8 * rows + 4096
        self._lead = _short_draws(prefix_length, np.random.default_rng(seed)).tobytes()
        random = np.random.default_rng(seed)
        starts = range(0, prefix_length + rows * units, _DRAWS_PER_CHUNK)
        chunks = [
            np.packbits(_draw_dropout_mask(_DRAWS_PER_CHUNK, dropout, random))
            for _ in starts
        ]
        self._bits = np.concatenate(chunks)

    def after(self, random: np.random.Generator) -> _DropoutMaskReader:
        """Return a mask reader at the generator's current offset, located by its next 128 bits."""
        return _DropoutMaskReader(
            self._bits, self._lead.index(_short_draws(8, random).tobytes()) // 2
        )


def _train_block(
    fits: list[tuple[NetModel, np.ndarray, int]], seed: int, block: np.ndarray
) -> np.ndarray:
    """Train each network for one epoch on a block and concatenate the results.

    Each result holds the example count, the summed loss, and the updated weights and moments
    multiplied by that count.
    """
    results, block = [], np.asfortranarray(block)
    rows = block[:, 1:].astype(np.float32, order="C")
    get_shared_masks = lru_cache(maxsize=1)(_SharedDropoutMasks)
    for net, moments, holdout_fold in fits:
        epoch_seed = (seed, len(net.losses), len(block))
        units = sum(units + units % 2 for _, units in net.settings.shapes[:-1])
        shared_masks = get_shared_masks(
            epoch_seed, net.settings.dropout, len(block), units
        )
        rows[:, 1:] = net.standardise(block[:, 2:])
        examples = rows.compress(block[:, 0] != holdout_fold, axis=0)
        state = np.vstack([net.weights, moments], dtype=np.float32)
        loss = _run_adam_epoch(
            net, state, examples, np.random.default_rng(epoch_seed), shared_masks
        )
        results += [
            [len(examples), loss],
            len(examples) * state.ravel().astype(np.float64),
        ]
    return np.concatenate(results)


def _run_adam_epoch(
    net: NetModel,
    state: np.ndarray,
    examples: np.ndarray,
    random: np.random.Generator,
    shared_masks: _SharedDropoutMasks,
) -> float:
    """Run an epoch of Adam (Kingma and Ba, 2015) on `state` in place and return the summed loss."""
    settings, (weights, first_moment, second_moment) = net.settings, state
    gradient = np.zeros_like(weights)
    layers = _unflatten_weights(weights, settings)
    layer_gradients = _unflatten_weights(gradient, settings)
    indices = random.permutation(len(examples))
    batch_size = _batch_size(len(examples))
    loss = 0.0
    starts = range(0, len(indices), batch_size)
    mask_reader = shared_masks.after(random)
    for step, start in enumerate(starts, start=len(net.losses) * len(starts) + 1):
        batch = examples.take(indices[start : start + batch_size], axis=0)
        labels, inputs = batch[:, :1], batch[:, 1:]
        loss += _backpropagate(
            layers, layer_gradients, inputs, labels, settings.dropout, mask_reader
        )
        first_moment += (1 - _BETA1) * (gradient - first_moment)
        second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
        step_size = (
            settings.learning_rate * math.sqrt(1 - _BETA2**step) / (1 - _BETA1**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return loss


def _short_draws(count: int, random: np.random.Generator) -> np.ndarray:
    """Draw uint16 values by splitting 32-bit words, which are drawn in pairs except at the ends."""
    num_words = (count + 1) // 2
    bit_generator = random.bit_generator
    num_buffered = bit_generator.state["has_uint32"]
    num_pairs, remainder = divmod(num_words - num_buffered, 2)
    words = np.empty(num_words, np.uint32)
    if num_buffered:
        words[0] = random.integers(2**32, dtype=np.uint32)
    words[num_buffered : num_words - remainder] = bit_generator.random_raw(
        num_pairs
    ).view(np.uint32)
    if remainder:
        words[-1] = random.integers(2**32, dtype=np.uint32)
    return words.view(np.uint16)[:count]


def _draw_dropout_mask(
    count: int, dropout: float, random: np.random.Generator | _DropoutMaskReader
) -> np.ndarray:
    """Return the dropout mask for the next `count` units; True means the unit is kept."""
    if isinstance(random, _DropoutMaskReader):
        return random.take(count)
    return _short_draws(count, random) >= int(dropout * 2**16)


def _backpropagate(
    layers: list[np.ndarray],
    layer_gradients: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    random: np.random.Generator | _DropoutMaskReader,
) -> float:
    """Write the mean cross-entropy gradient into `layer_gradients` and return the summed loss."""
    activations, scaled_masks = [inputs], []
    for layer in layers[:-1]:
        hidden = activations[-1] @ layer[:-1]
        hidden += layer[-1]
        mask = _draw_dropout_mask(hidden.size, dropout, random).reshape(hidden.shape)
        mask &= hidden > 0
        scaled_mask = mask.view(np.uint8).astype(np.float32)
        scaled_mask *= np.float32(1 / (1 - dropout))
        hidden *= scaled_mask
        scaled_masks.append(scaled_mask)
        activations.append(hidden)
    logits = activations[-1] @ layers[-1][:-1] + layers[-1][-1]
    error = (_sigmoid(logits) - labels) / len(labels)
    for layer, gradient in zip(reversed(layers), reversed(layer_gradients)):
        activation = activations.pop()
        has_single_unit = layer.shape[1] == 1
        np.matmul(activation.T, error, out=gradient[:-1])
        gradient[-1] = error.sum() if has_single_unit else np.einsum("ij->j", error)
        if scaled_masks:
            error = np.dot(error, layer[:-1].T, out=activation)
            error *= scaled_masks.pop()
    return float((np.logaddexp(0, logits) - labels * logits).sum())
