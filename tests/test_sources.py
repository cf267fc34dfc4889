import csv
import io
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from regulars.errors import DataCheckError, InputError
from regulars.operators.checks import require_finite, require_unique
from regulars.session import run_concurrently
from regulars.sources import records, schemas
from regulars.sources.csv_files import read_csv, write_csv
from regulars.sources.incremental import IncrementalTable
from regulars.sources.outputs import Output
from regulars.sources.scratch import materialise, scratch_path, scratch_scope
from regulars.sources.tables import read_table
from tests.helpers import assert_same_rows, configured, spark_frame

REGIONS_SCHEMA = schemas.SCHEMAS["city_regions"]


def generate_csv_edge_cases(count):
    """Generate random strings containing CSV special characters."""
    rng = random.Random(1)
    return [
        "".join(rng.choices('",\\\r\n\t #aé', k=rng.randrange(6))) for _ in range(count)
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", "null", "\\N", *generate_csv_edge_cases(400)]
    numbers = [None, *(n / 7 for n in range(1, len(texts)))]
    df = spark_frame(spark, a=texts, n=range(len(texts)), x=numbers, z=texts[::-1])
    assert_same_rows(write_csv(df, f"{tmp_path}/out"), df)
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", df.schema), df)


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_reads_multiline_csv_across_partitions(spark, tmp_path, record_end):
    def quote_field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    texts = [
        None,
        "",
        "a\r\nb",
        "a\rb",
        "\r",
        "a,n,z\n" * 3,
        "long\r\n" * 400,
        *generate_csv_edge_cases(400),
    ]
    lines = (
        f"{quote_field(a)},{n},{quote_field(z)}"
        for n, (a, z) in enumerate(zip(texts, texts[::-1]))
    )
    (tmp_path / "one.csv").write_bytes(
        record_end.join(["\ufeffa,n,z", *lines, ""]).encode()
    )
    expected_df = spark_frame(spark, a=texts, n=range(len(texts)), z=texts[::-1])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/one.csv", expected_df.schema), expected_df
        )


def test_plain_csv_is_partitioned_without_shuffle(spark, tmp_path):
    (tmp_path / "city_regions.csv").write_text(
        "city,region,priority\n" + '"A,B",C,1\n' * 1_000
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        by_partition = read_table(spark, str(tmp_path), "city_regions").groupBy(
            F.spark_partition_id()
        )
        partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 100


def test_rejects_unclosed_quotes_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('city,region,priority\n"A,B,1\nC,D,2\n')
    with pytest.raises(InputError, match="never closed"):
        read_csv(spark, str(tmp_path), REGIONS_SCHEMA)
    (tmp_path / "b.csv").write_text("region,city,priority\n")
    with pytest.raises(InputError, match="different headers"):
        read_csv(spark, str(tmp_path), REGIONS_SCHEMA)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "city_regions.csv").write_bytes(
        b',priority,region,city\r\n0,2,"",A\r\n'
    )
    assert read_table(spark, str(tmp_path), "city_regions").collect() == [("A", "", 2)]


def test_reads_pandas_exports_without_preprocessing(spark, tmp_path):
    header = ",order_date,Sales qty,sales_amount,currency,user_id,r_id\n"
    (tmp_path / "orders.csv").write_text(f'{header}0,2019-01-02,1,"",INR,5,567.0\n')
    actual_df = read_table(spark, str(tmp_path), "food_orders")
    assert actual_df.schema.simpleString() == schemas.ORDERS.simpleString()
    assert actual_df.collect() == [(0, date(2019, 1, 2), 1, None, "INR", 5, 567)]

    (tmp_path / "food_orders.csv").write_text(f"{header}0,2019-01-02,1,1,INR,5,567.5\n")
    with pytest.raises(
        SparkRuntimeException, match="r_id holds a value that is no bigint: 567.5"
    ):
        read_table(spark, str(tmp_path), "food_orders").collect()


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "city_regions.csv").write_text("city,region\nA,B\n")
    with pytest.raises(InputError, match="lacks the column.*priority"):
        read_table(spark, str(tmp_path), "city_regions")
    with pytest.raises(InputError, match="food_orders is missing"):
        read_table(spark, str(tmp_path), "food_orders")


def test_enforce_schema_widens_narrow_types_and_rejects_incompatible_types(spark):
    df = spark.sql("SELECT 1Y AS priority, 'A' AS city, 'B' AS region, 0 AS extra")
    assert (
        schemas.enforce_schema(df, REGIONS_SCHEMA, "map").schema.simpleString()
        == REGIONS_SCHEMA.simpleString()
    )
    with pytest.raises(InputError, match="priority is string, expected int"):
        schemas.enforce_schema(
            df.withColumn("priority", F.lit("1")), REGIONS_SCHEMA, "map"
        )


def test_parses_records_from_standard_csv_writer(spark):
    def to_csv_line(name):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, 5, name, *[""] * 7, name[::-1], ""])
        return buffer.getvalue().removesuffix("\r\n")

    names = ['",' * 50_000, *generate_csv_edge_cases(400)]
    feed_df = spark_frame(
        spark, line_no=range(len(names)), line=list(map(to_csv_line, names))
    )
    parsed_df = records.parse_records(
        feed_df.selectExpr("*", "'f' file_name"), records.RESTAURANT_RECORD
    )
    actual = parsed_df.orderBy("line_no").select("status", "name", "address").collect()
    assert actual == [("ok", name or None, name[::-1] or None) for name in names]


def test_output_is_overwritten_only_on_successful_write(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been written"):
        output.load_table()
    output.save_table(spark.range(5))
    output.save_table(spark.range(2))
    with pytest.raises(DataCheckError, match="id must identify each row"):
        output.save_table(
            spark_frame(spark, id=[1, 1]), lambda df: require_unique(df, "id")
        )
    assert_same_rows(output.load_table(), spark.range(2))
    output.save_table(spark.range(3))
    assert_same_rows(output.load_table(), spark.range(3))


def test_data_checks_report_failure_details(spark):
    df = spark_frame(spark, id=[1, 2, 3], x=[None, float("nan"), 1.0])
    with pytest.raises(DataCheckError, match="'x': 2"):
        require_finite(df, ["id", "x"])
    with pytest.raises(DataCheckError, match="expected 4 values of id, found 3"):
        require_unique(df, "id", expected=4)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_compacts_small_batches_without_rewriting_large_snapshot(spark, tmp_path):
    table = IncrementalTable(
        Output(spark, str(tmp_path)), ["key"], add_up, compact_after=2
    )
    table.replace(spark.range(100_000).selectExpr("id AS key", "1L AS n"))
    for batch_id in range(3):
        table.apply(spark_frame(spark, key=[5, -1], n=[10, 10]), {"batch": batch_id})
    metadata = table.output.current().notes
    assert (metadata["snapshot"], len(metadata["batches"])) == (1, 1)
    assert sorted(table.read().where("n != 1").collect()) == [(-1, 30), (5, 31)]


def test_incremental_table_applies_each_batch_once_across_compactions(spark, tmp_path):
    table = IncrementalTable(
        Output(spark, str(tmp_path)), ["key"], add_up, compact_after=2
    )
    for batch_id in range(5):
        batch_df = spark_frame(
            spark, key=[None, "shared", f"own {batch_id}"], n=[1, 10, 100]
        )
        assert table.apply(batch_df, {"batch": batch_id})
        assert not table.apply(batch_df, {"batch": batch_id})
    assert not table.apply(batch_df, {"batch": 2})
    expected = {
        None: 5,
        "shared": 50,
        **{f"own {batch_id}": 100 for batch_id in range(5)},
    }
    assert dict(table.read().collect()) == expected
    assert table.read().count() == len(expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialised_df.inputFiles()
    )


def test_scratch_path_requires_shared_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch_path(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/w"}, sparkContext=spark_context
            ),
            "table",
        )


def test_scratch_scope_cleans_up_tables_from_all_its_threads(spark):
    def write_scratch_table():
        (file,) = materialise(spark.range(0, 3, 1, 1), "numbers").inputFiles()
        return Path(file.removeprefix("file://")).parent

    unscoped_dir = write_scratch_table()
    with scratch_scope(spark):
        scoped_dirs = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_compaction_bounds_directory_count_of_append_only_table(spark, tmp_path):
    table = IncrementalTable(Output(spark, str(tmp_path)), compact_after=8)
    table.replace(spark.range(100, 20_000, 1, 1))
    for batch_id in range(100):
        table.apply(spark.range(batch_id, batch_id + 1, 1, 1), {"batch": batch_id})
        assert len(table.output.current().notes["batches"]) < 8
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 8
    assert_same_rows(table.read(), spark.range(20_000))
