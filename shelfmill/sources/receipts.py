"""Manifests that mark an output folder as complete and record the job's audit metrics.

A manifest is written to a new folder only after its data has been validated, so partially
written or rejected output never has one.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfmill.functions.text import build_ddl
from shelfmill.sources.files import HadoopPath

MANIFEST_FILE = "_receipt.json"
OUTDATED_MARKER = "_outdated"


class IncompleteOutput(RuntimeError):
    """A job was about to read a folder that is missing or was not completely written."""


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class RunAttempt:
    """One attempt of a run. A restart keeps the run ID and increments the attempt number."""

    run_id: str = field(default_factory=_new_run_id)
    number: int = 1


@dataclass(frozen=True)
class Manifest:
    """Audit record of a job's input and output.

    Attributes:
        columns: Ordered mapping of output column names to SQL types.
        amount: For an extract, the exact control total as a string.
        text_bytes: For a Silver dimension, the uncompressed size of each string column.
    """

    layer: str
    name: str
    columns: dict[str, str]
    rows_in: int
    rows_out: int
    attempt: RunAttempt
    amount: str | None = None
    text_bytes: dict[str, int] | None = None

    @property
    def schema(self) -> str:
        return build_ddl(self.columns)

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out


def write_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    HadoopPath(spark, f"{folder}/{MANIFEST_FILE}").create_json(asdict(manifest))


def mark_outdated(spark: SparkSession, folder: str) -> None:
    """Invalidate the folder's manifest, if any, without modifying its data."""
    if HadoopPath(spark, f"{folder}/{MANIFEST_FILE}").exists():
        HadoopPath(spark, f"{folder}/{OUTDATED_MARKER}").touch()


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Return the folder's manifest, or None if the folder is missing, incomplete or outdated."""
    manifest_path = HadoopPath(spark, f"{folder}/{MANIFEST_FILE}")
    if (
        not manifest_path.exists()
        or HadoopPath(spark, f"{folder}/{OUTDATED_MARKER}").exists()
    ):
        return None
    payload = manifest_path.read_json()
    return Manifest(**{**payload, "attempt": RunAttempt(**payload["attempt"])})


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Observe the row count (``rows``) and any extra aggregates during the next action.

    Use this only after the last shuffle. Spark counts each task of the final stage once, but
    double-counts earlier stages when they are recomputed after executor loss.
    """
    observation = Observation()
    metrics = {"rows": "count(*)", **aggregates}
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return rows.observe(observation, *columns), observation
