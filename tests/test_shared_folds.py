"""Tests for computation shared across folds in neural network training, using synthetic users."""

from unittest import mock

import numpy as np
import pytest

from regulars.churn import network
from regulars.churn.inputs import NUMERIC_FEATURES
from regulars.operators.scaling import Scaler, fit_standard_scaler, fit_standard_scalers


def train_epoch(settings, num_users, folds):
    rng = np.random.default_rng(0)
    block = np.hstack(
        [rng.integers((5, 2), size=(num_users, 2)), rng.normal(size=(num_users, 8))]
    )
    scaler = Scaler(
        dict.fromkeys(NUMERIC_FEATURES, 0.0), dict.fromkeys(NUMERIC_FEATURES, 1.0)
    )
    net = network.NetModel(settings, scaler, network._init_weights(settings, 0), [])
    moments = np.zeros((2, len(net.weights)), np.float32)
    return network._train_block([(net, moments, fold) for fold in folds], 42, block)


def test_random_draws_are_shared_across_folds():
    def count_random_draws(folds):
        with mock.patch.object(
            network, "_short_draws", wraps=network._short_draws
        ) as draws_spy:
            train_epoch(network.NetSettings(), 2000, folds)
        return sum(call.args[0] for call in draws_spy.call_args_list)

    assert count_random_draws(range(-1, 5)) < 1.01 * count_random_draws([-1])


@pytest.mark.parametrize("users", [1, 7, 333, 9001])
@pytest.mark.parametrize("layers", [(64, 32, 16), (5, 4, 3)])
def test_sharing_dropout_masks_does_not_change_training_results(
    monkeypatch, users, layers
):
    shared_result = train_epoch(network.NetSettings(*layers), users, range(-1, 5))
    monkeypatch.setattr(network._SharedDropoutMasks, "after", lambda _, rng: rng)
    assert np.array_equal(
        shared_result, train_epoch(network.NetSettings(*layers), users, range(-1, 5))
    )


def test_pooled_scalers_match_scalers_fitted_on_training_folds(spark):
    df = spark.range(0, 500, 1, 2).selectExpr(
        "nullif(int(sqrt(id)) % 4, 3) AS part",
        "1e6 + id AS far",
        "id * id AS skewed",
        "if(part = 1, id, 0.1D) AS constant",
        "if(part = 1, id, NULL) AS absent",
    )
    features = df.columns[1:]
    for fold, actual in fit_standard_scalers(
        df, "part", features, ["skewed"], [-1, 1]
    ).items():
        expected = fit_standard_scaler(
            df.filter(f"part != {fold}"), features, ["skewed"]
        )
        assert actual.rounded() == expected.rounded()
        assert actual.scales == pytest.approx(expected.scales, rel=1e-10)
