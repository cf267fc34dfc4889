"""Tests for counting distinct order days per user, using synthetic orders."""

from unittest import mock

import pytest

from regulars.customers import features
from tests.helpers import spark_frame


@pytest.mark.parametrize(
    ("span", "needs_sets"), [(129, False), (2048, False), (2049, True)]
)
def test_distinct_day_count_avoids_set_aggregation_for_short_date_ranges(
    spark, capsys, span, needs_sets
):
    days_by_user = {
        1: [0, 0, 63, 64, 64, 127, span - 1],
        2: [1, 65, None],
        3: [None],
        None: [5, 5],
    }
    user_ids, offsets = zip(
        *((user_id, day) for user_id, days in days_by_user.items() for day in days)
    )
    orders_df = spark_frame(
        spark, user_id=list(user_ids), day=list(offsets)
    ).selectExpr(
        "user_id",
        "date_from_unix_date(int(day) - 70) AS order_date",
        "1D AS sales_qty",
        "1D AS sales_amount",
    )
    with mock.patch.object(
        features, "materialise", wraps=features.materialise
    ) as materialise_spy:
        stats_df = features.order_statistics(
            orders_df, features.get_order_date_range(orders_df)
        )
    assert dict(stats_df.select("user_id", "revisit_count").collect()) == {
        1: 4,
        2: 1,
        3: -1,
        None: 0,
    }
    materialise_spy.call_args.args[0].explain()
    assert ("ObjectHashAggregate" in capsys.readouterr().out) == needs_sets
