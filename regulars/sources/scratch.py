"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once is written there as Parquet. This truncates its lineage,
survives executor loss, enables column pruning downstream, and gives Spark accurate size statistics.

A scratch table is deleted when the `scratch_scope` it was created in exits, or otherwise when the
process exits. The folder is `spark.checkpoint.dir`, falling back to the session's warehouse.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from regulars.errors import InputError
from regulars.sources import files

_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_single_machine_root: str | None = None


def set_local_scratch_folder(folder: str) -> None:
    """Name the scratch folder of `local[...]` sessions that have no checkpoint folder."""
    global _single_machine_root
    _single_machine_root = folder


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _single_machine_root or warehouse_dir
    if warehouse_dir.startswith("file:"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


def _run_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    with _lock:
        if root not in _run_folders:
            _run_folders[root] = files.make_temp_folder(spark, root)
    return _run_folders[root]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the current scope, or else in this process's scratch folder."""
    return f"{_scope.get() or _run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Save results before it exits."""
    with files.temporary_folder(spark, _run_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint folder, if unset, so iterative MLlib algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_run_folder(spark)}/checkpoints")


def materialise(rows: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back."""
    return store(rows, scratch_path(rows.sparkSession, name))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
