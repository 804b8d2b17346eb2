"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfmill.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Subfolder of the scratch root that holds all of this process's scratch data.
_PROCESS_FOLDER = f"shelfmill-{uuid.uuid4().hex}"

_folder_lock = threading.Lock()
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A cluster must name that folder. A local session without one gets a temporary folder, which
    is removed when the process ends.
    """
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir
    if not has_scratch(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _folder_lock:
        return _get_local_temp_dir()


def has_scratch(spark: SparkSession) -> bool:
    """Return whether a scratch root is available, for jobs where it is optional."""
    return bool(_get_checkpoint_dir(spark)) or spark.sparkContext.master.startswith(
        "local"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


@cache
def _get_local_temp_dir() -> str:
    folder = tempfile.mkdtemp(prefix="shelfmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    parent = _working_folder.get() or f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. Call only when no DataFrame still depends on them."""
    if _get_checkpoint_dir(spark) or _get_local_temp_dir.cache_info().currsize:
        process_dir = HadoopPath(spark, f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}")
        process_dir.file_system.delete(process_dir.path, True)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder for intermediate output and delete it on exit."""
    folder = new_scratch_path(spark, label)
    temp_dir = HadoopPath(spark, folder)
    temp_dir.file_system.mkdirs(temp_dir.path)
    try:
        yield folder
    finally:
        temp_dir.file_system.delete(temp_dir.path, True)


def materialised(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a scratch Parquet table, truncating its lineage.

    Later reads benefit from column pruning, and Spark chooses join strategies from the actual
    data size. ``clear_scratch`` deletes the table.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch tables."""
    with temporary_folder(spark, "steps") as folder:
        token = _working_folder.set(folder)
        try:
            result_df = compute()
        finally:
            _working_folder.reset(token)
        return materialised(result_df)
