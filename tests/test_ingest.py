"""Tests that ingestion is idempotent and independent of file arrival order."""

import shutil

import pyarrow.parquet as pq
import pytest
from regulars.ingest.feeds import LandedFeed
from regulars.ingest.refresh import RegionMappedOrders
from regulars.plans.analysis import Analysis
from regulars.plans.definitions import build_definition_sql
from regulars.plans.feeds import jobs
from regulars.sources.outputs import Output
from regulars.sources.records import ORDER_RECORD
from regulars.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    find_commit_files,
    run_sql,
    stopping_before,
)


def test_ingest_is_idempotent_and_quarantines_raw_text(spark, dirty_dir, tmp_path):
    first_run_df = jobs.order_csv_ingest(spark, dirty_dir, str(tmp_path))
    commit_files = find_commit_files(tmp_path)
    assert_same_rows(
        jobs.order_csv_ingest(spark, dirty_dir, str(tmp_path)), first_run_df
    )
    assert find_commit_files(tmp_path) == commit_files
    quarantine_df = LandedFeed(
        spark, str(tmp_path), "order_feed", ORDER_RECORD
    ).quarantine.read()
    invalid_df = first_run_df.filter("status NOT IN ('ok', 'header')").select(
        "line_no", "status"
    )
    expected_df = invalid_df.join(read_table(spark, dirty_dir, "order_feed"), "line_no")
    assert_same_rows(quarantine_df, expected_df.select(*quarantine_df.columns))


@pytest.mark.parametrize("commit", ["order_feed_valid/v000001", "orders/v000004"])
def test_upsert_resumes_after_crash(spark, dirty_dir, tmp_path, commit):
    with stopping_before(commit), pytest.raises(SimulatedCrash):
        jobs.order_upsert(spark, dirty_dir, str(tmp_path))
    for job_name in ("order_upsert", "order_csv_ingest"):
        actual_df = getattr(jobs, job_name)(spark, dirty_dir, str(tmp_path))
        assert_same_rows(actual_df, run_sql(build_definition_sql(job_name), dirty_dir))


@pytest.mark.parametrize("kind", ["order", "restaurant"])
def test_large_backlog_is_upserted_per_file_and_resumes_after_crash(
    spark, dirty_dir, tmp_path, kind
):
    data_dir = str(shutil.copytree(dirty_dir, tmp_path / "data"))
    job = getattr(jobs, f"{kind}_upsert")
    feed = pq.read_table(f"{data_dir}/{kind}_feed.parquet")
    file_names = [f"drop-{i * 20 // len(feed):02d}.csv" for i in range(len(feed))]
    pq.write_table(
        feed.set_column(1, "file_name", [file_names]), f"{data_dir}/{kind}_feed.parquet"
    )
    with stopping_before(f"{kind}s/v000012"), pytest.raises(SimulatedCrash):
        job(spark, data_dir, str(tmp_path))
    assert len(Output(spark, f"{tmp_path}/{kind}s").current().notes["progress"]) == 10
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)),
        run_sql(build_definition_sql(f"{kind}_upsert"), data_dir),
    )
    assert len(find_commit_files(tmp_path / f"{kind}s")) == 21


def test_ltv_refresh_is_idempotent(spark, dirty_dir, tmp_path):
    first_run_df = jobs.user_ltv_refresh(spark, dirty_dir, str(tmp_path))
    commit_files = find_commit_files(tmp_path)
    assert_same_rows(
        jobs.user_ltv_refresh(spark, dirty_dir, str(tmp_path)), first_run_df
    )
    assert find_commit_files(tmp_path) == commit_files


def test_backfill_applies_current_region_mapping_to_stored_orders(
    spark, dirty_dir, tmp_path
):
    old_mapping_df = read_table(spark, dirty_dir, "city_regions").filter("priority < 3")
    stored_orders = RegionMappedOrders(Output(spark, f"{tmp_path}/mapped_orders"))
    stored_orders.store(
        Analysis(spark, dirty_dir, city_regions=old_mapping_df).clean_orders
    )
    remapped_df = jobs.region_backfill(spark, dirty_dir, str(tmp_path))
    assert ("Old-Town", "North", "East") in remapped_df.drop("order_no").collect()
    assert jobs.region_backfill(spark, dirty_dir, str(tmp_path)).isEmpty()
    assert_same_rows(
        stored_orders.read(), run_sql(build_definition_sql("clean_orders"), dirty_dir)
    )
