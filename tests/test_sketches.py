"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from regulars.orders.cuisines import expand_orders
from regulars.plans.cleaning.jobs import approx_distinct_profile
from regulars.plans.orders.jobs import approx_outlier_bounds
from regulars.segments.model import SEGMENT_FEATURES
from regulars.segments.reports import estimated_quartiles
from tests.helpers import to_pandas


def assert_near_quantile(estimate, values, probability):
    assert estimate >= np.quantile(values, probability - 0.001, method="lower") - 1e-12
    assert estimate <= np.quantile(values, probability + 0.001, method="higher") + 1e-12


def test_approx_outlier_bounds(spark, analysis):
    expanded_orders = to_pandas(
        expand_orders(analysis.clean_orders, analysis.cuisine_entries)
    )
    actual = to_pandas(approx_outlier_bounds(spark, analysis.tables.folder), "measure")
    assert len(actual) == 3
    for measure, bounds in actual.iterrows():
        log_values = np.log1p(expanded_orders[measure][expanded_orders[measure] > -1])
        assert_near_quantile(bounds.q1, log_values, 0.25)
        assert_near_quantile(bounds.q3, log_values, 0.75)
        assert bounds.upper_bound == pytest.approx(
            bounds.q3 + 1.5 * (bounds.q3 - bounds.q1)
        )
        inlier_count = log_values.between(
            bounds.lower_bound - 1e-9, bounds.upper_bound + 1e-9
        ).sum()
        assert (bounds.row_count, bounds.outliers) == (
            len(expanded_orders),
            len(expanded_orders) - inlier_count,
        )


def test_approx_feature_quartiles(analysis):
    users = to_pandas(analysis.paying_users)
    actual = to_pandas(estimated_quartiles(analysis.paying_users), "feature")
    for name in SEGMENT_FEATURES:
        row = actual.loc[name]
        for column, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_quantile(row[column], users[name], probability)
        assert (row.user_count, row.scale) == (len(users), row.q3 - row.q1 or 1)


def test_approx_distinct_counts(spark, dirty_dir):
    actual = to_pandas(
        approx_distinct_profile(spark, dirty_dir), "table_name", "column_name"
    )
    assert len(actual) == 28
    assert not {"name", "email", "password"} & set(actual.loc["app_users"].index)
    for (table, column), row in actual.iterrows():
        values = pd.read_parquet(f"{dirty_dir}/{table}.parquet")[column]
        values = values.mask(values.isin([np.inf, -np.inf]))
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
