"""Staged table overwrites that preserve the current version on failure."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shelfmill.sources.files import HadoopPath

_STAGING_FOLDER = "_drafts"
_SUPERSEDED_FOLDER = "_superseded"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder to write and validate, then promote it to ``folder`` on success.

    If the ``with`` block fails, the staging folder is deleted and ``folder`` is unchanged. The
    previous version is never deleted: it is archived to ``_superseded/<name>/<time>`` next to
    the table.
    """
    parent, name = _split_parent_and_name(spark, folder)
    version = f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging_folder = f"{parent}/{_STAGING_FOLDER}/{version}"
    staging_path = HadoopPath(spark, staging_folder)
    table_path = HadoopPath(spark, folder)
    try:
        yield staging_folder
    except BaseException:
        staging_path.file_system.delete(staging_path.path, True)
        raise
    if not table_path.exists():
        staging_path.move_to(table_path)
        return
    archive_path = HadoopPath(spark, f"{parent}/{_SUPERSEDED_FOLDER}/{version}")
    table_path.move_to(archive_path)
    try:
        staging_path.move_to(table_path)
    except BaseException:
        archive_path.move_to(table_path)
        raise


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List a table's archived versions, oldest first, for comparisons and retention jobs."""
    parent, name = _split_parent_and_name(spark, folder)
    return HadoopPath(spark, f"{parent}/{_SUPERSEDED_FOLDER}/{name}").find("*")


def _split_parent_and_name(spark: SparkSession, folder: str) -> list[str]:
    return HadoopPath(spark, folder).address.rsplit("/", 1)
