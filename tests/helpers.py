"""Result comparison helpers and brute-force reference implementations."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from regulars.sources import files
from regulars.sources.outputs import COMMIT_FILE
from regulars.sources.schemas import SCHEMAS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(version: str) -> Iterator[None]:
    """Simulate a crash after this output version is written but before it is committed."""
    original_write_json = files.write_json

    def write_or_crash(spark, path, content):
        if path.endswith(f"{version}/{COMMIT_FILE}"):
            raise SimulatedCrash
        original_write_json(spark, path, content)

    with mock.patch.object(files, "write_json", write_or_crash):
        yield


def find_commit_files(folder: Path) -> set[Path]:
    return set(folder.rglob(COMMIT_FILE))


def run_jobs(
    spark: SparkSession, jobs: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run jobs concurrently, since each spends most of its time waiting on small datasets."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for name, job in jobs.items()
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def to_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def spark_frame(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points])


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels == 1].to_numpy()
    negative = scores[labels == 0].to_numpy()
    return float((np.sign(positive[:, None] - negative).mean() + 1) / 2)


def f1_score(labels: pd.Series, predictions: pd.Series) -> float:
    return 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum())


def _columns(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table):
    sort_columns = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in sort_columns])
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, 1e-9, 1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
