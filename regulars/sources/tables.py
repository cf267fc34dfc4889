"""Readers for the input tables in a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regulars.errors import InputError
from regulars.session import run_concurrently
from regulars.sources import files
from regulars.sources.csv_files import read_csv
from regulars.sources.schemas import SCHEMAS, enforce_schema

# The shorter file names that the upstream service uses for its three CSV exports.
EXPORT_NAMES = {
    "food_orders": "orders",
    "restaurants": "restaurant",
    "app_users": "users",
}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's file or folder path, preferring `<name>.parquet` to `<name>.csv`."""
    for file_name in (
        f"{name}.parquet",
        f"{name}.csv",
        f"{EXPORT_NAMES.get(name, name)}.csv",
    ):
        if files.exists(spark, f"{data_dir}/{file_name}"):
            return f"{data_dir}/{file_name}"
    raise InputError(
        f"input {name} is missing: no {name}.parquet or {name}.csv in {data_dir}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    path = locate_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name])
    return enforce_schema(spark.read.parquet(path), SCHEMAS[name], path)


class Tables:
    """Lazily loaded input tables by name. DataFrames passed by keyword override the files."""

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark = spark
        self.folder = folder
        self._opened = given

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, as listing files and reading footers is I/O-bound."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )
