"""Test that streaming jobs match batch results despite out-of-order data and mid-run failures."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from regulars.customers import lapses, lifetime
from regulars.errors import InputError
from regulars.plans.analysis import Analysis
from regulars.plans.definitions import build_definition_sql
from regulars.sources.tables import read_table
from regulars.streaming.customers import UserLapses, UserLifetime
from regulars.streaming.orders import (
    CleanOrders,
    FeedIngest,
    OrderDedup,
    RegionCoverage,
)
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    run_sql,
    spark_frame,
    stopping_before,
)


@pytest.fixture(scope="module")
def listings(spark, dirty_dir):
    return Analysis(spark, dirty_dir).listings


@pytest.fixture
def replay(dirty_dir, tmp_path_factory):
    """Stream a table in three random micro-batches, injecting a failure into the second commit."""

    def run_stream(job, sink_table, source="food_orders"):
        source_table = pq.read_table(f"{dirty_dir}/{source}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), 3
        )
        input_dir = tmp_path_factory.mktemp("arrivals")
        for batch_id in (0, 1):
            pq.write_table(
                source_table.take(batch_indices[batch_id]),
                input_dir / f"{batch_id}.parquet",
            )
        with stopping_before(sink_table.output.folder(2)), pytest.raises(
            StreamingQueryException
        ):
            job.catch_up(str(input_dir), files_per_batch=1)
        job.catch_up(str(input_dir), files_per_batch=1)
        pq.write_table(source_table.take(batch_indices[2]), input_dir / "2.parquet")
        return job.catch_up(str(input_dir))

    return run_stream


def test_clean_orders(spark, dirty_dir, listings, replay, tmp_path):
    job = CleanOrders(spark, str(tmp_path), listings)
    assert_same_rows(
        replay(job, job.quarantine),
        run_sql(build_definition_sql("clean_orders"), dirty_dir),
    )
    assert_same_rows(
        job.quarantine.read(),
        run_sql(build_definition_sql("rejected_orders"), dirty_dir),
    )


def test_lifetime_values(spark, dirty_dir, replay, tmp_path):
    job = UserLifetime(spark, str(tmp_path))
    assert_same_rows(
        replay(job, job.totals),
        run_sql(build_definition_sql("user_ltv_churn"), dirty_dir),
    )


def test_lapses(spark, dirty_dir, replay, tmp_path):
    job = UserLapses(spark, str(tmp_path))
    orders_df = read_table(spark, dirty_dir, "food_orders")
    actual_df = replay(job, job.lapses)
    periods_df = lapses.merge_activity_periods(
        lapses.build_partial_activity_periods(orders_df, job.rule), job.rule
    )
    assert_same_rows(
        actual_df,
        lapses.filter_started_lapses(lapses.with_lapses(periods_df, job.rule)),
    )
    churned_df = (
        lifetime.lifetime_values(orders_df, job.rule)
        .where("churn = 1")
        .select("user_id")
    )
    assert_same_rows(
        actual_df.where("returned_on IS NULL").select("user_id"), churned_df
    )


def test_late_orders_split_and_retract_stored_lapse(spark, tmp_path):
    job = UserLapses(spark, str(tmp_path))
    start_date = date(2018, 1, 1)

    def process_and_get_lapses(batch_id, *day_offsets):
        dates = [start_date + timedelta(offset) for offset in day_offsets]
        job.process(
            spark_frame(spark, user_id=[1] * len(day_offsets), order_date=dates),
            {"batch": batch_id},
        )
        intervals = job.result().select("last_order_date", "returned_on").collect()
        return sorted(
            tuple((day - start_date).days for day in interval) for interval in intervals
        )

    assert process_and_get_lapses(0, 0, 600) == []
    assert process_and_get_lapses(1, 0) == [(0, 600)]
    assert process_and_get_lapses(2, 300) == [(0, 300), (300, 600)]
    assert process_and_get_lapses(3, 100) == [(300, 600)]


def test_rejects_existing_tables_without_checkpoint(spark, dirty_dir, tmp_path):
    job = UserLifetime(spark, str(tmp_path))
    job.process(read_table(spark, dirty_dir, "food_orders"), {"batch": 0})
    with pytest.raises(InputError, match="no checkpoint"):
        job.catch_up(dirty_dir)


def test_order_dedup(spark, dirty_dir, replay, tmp_path):
    job = OrderDedup(spark, str(tmp_path))
    dedup_keys = ["r_id", "user_id", "order_date"]
    orders_df = read_table(spark, dirty_dir, "food_orders")
    actual_df = replay(job, job.visits)
    expected = to_pandas(orders_df).groupby(dedup_keys).order_no.agg(["min", "count"])
    assert dict(actual_df.select("order_no", "copies").collect()) == dict(
        expected.to_numpy()
    )
    assert_same_rows(
        actual_df.drop("copies"),
        orders_df.join(actual_df.select("order_no"), "order_no"),
    )


def test_region_coverage(spark, dirty_dir, listings, replay, tmp_path):
    job = RegionCoverage(spark, str(tmp_path), listings)
    actual = to_pandas(replay(job, job.days), "order_date", "region")
    clean_orders = run_sql(build_definition_sql("clean_orders"), dirty_dir).to_pandas()
    by_date_region = clean_orders.fillna({"region": "Unmapped"}).groupby(
        ["order_date", "region"]
    )
    assert actual.order_count.equals(by_date_region.size())
    assert np.allclose(actual.total_sales, by_date_region.sales_amount.sum())
    assert actual.unrated_orders.sum() == (clean_orders.rating == "Unrated").sum()
    assert np.allclose(actual.day_share.groupby("order_date").sum(), 1)


def test_feed_ingest(spark, dirty_dir, replay, tmp_path):
    job = FeedIngest(spark, str(tmp_path))
    actual = to_pandas(replay(job, job.orders, "order_feed"), "file_name")
    lines = (
        run_sql(build_definition_sql("order_csv_ingest"), dirty_dir)
        .to_pandas()
        .sort_values("line_no")
    )
    status_counts = lines.groupby(["file_name", "status"]).size().unstack(fill_value=0)
    assert np.array_equal(actual[status_counts.columns + "_lines"], status_counts)
    latest_by_file = (
        lines[lines.status == "ok"].groupby("order_no").tail(1).groupby("file_name")
    )
    assert actual.current_orders.equals(latest_by_file.size())
    assert np.allclose(actual.current_amount, latest_by_file.sales_amount.sum())
    assert (
        job.quarantine.read().count()
        == (status_counts.malformed + status_counts.bad_value).sum()
    )


def test_single_user_batch_reads_one_lapse_bucket(spark, dirty_dir, tmp_path):
    job = UserLapses(spark, str(tmp_path))
    orders_df = read_table(spark, dirty_dir, "food_orders")
    job.process(orders_df.where("order_no % 2 = 0"), {"batch": 0})
    job.lapses.compact()
    job.process(orders_df.where("order_no % 2 = 1"), {"batch": 1})
    reopened_table = UserLapses(spark, str(tmp_path), buckets=5).lapses
    user_lapses_df = reopened_table.rows_for(orders_df.where("user_id = 9001"))
    buckets = {
        file.split("/")[-2]
        for file in user_lapses_df.inputFiles()
        if "/lapses/" in file
    }
    assert len(buckets) == 1 and not user_lapses_df.isEmpty()
    assert_same_rows(user_lapses_df, reopened_table.read().where("user_id = 9001"))
