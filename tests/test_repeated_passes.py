"""Tests for the overhead of repeated passes over a table, using synthetic data."""

import gc
from unittest import mock

import numpy as np
import pytest

from regulars.operators import quantiles
from regulars.operators.blocks import Blocks


def test_bucket_join_includes_only_values_near_quantiles(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ONE_PASS_BYTES", 0)
    values_df = quantiles.unpivot_series(
        spark.range(50_000), {"up": "sqrt(id)", "down": "-id / 7"}
    )
    df_class = type(values_df)
    with mock.patch.object(
        df_class, "join", autospec=True, side_effect=df_class.join
    ) as join_spy:
        actual = quantiles.exact_quantiles(values_df, (0.25, 0.5))
    assert max(call.args[0].count() for call in join_spy.call_args_list) < 500
    for name, values in {
        "up": np.sqrt(np.arange(50_000)),
        "down": -np.arange(50_000) / 7,
    }.items():
        expected = pytest.approx(np.quantile(values, (0.25, 0.5)), rel=1e-14)
        assert [quantile.interpolate() for quantile in actual[name]] == expected


def test_workers_exclude_imported_modules_from_garbage_collection(spark):
    def is_numpy_scanned_by_gc(_):
        return np.array([any(obj is vars(np) for obj in gc.get_objects())])

    with Blocks(spark.range(100), "id", ["id"], 100) as blocks:
        assert blocks.total(is_numpy_scanned_by_gc).tolist() == [0]
