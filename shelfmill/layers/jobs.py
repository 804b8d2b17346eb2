"""Job execution for a single layer."""

import logging
import time
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import SparkSession

from shelfmill.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from shelfmill.plans.extracts import ExtractSpec
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.receipts import Manifest

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

S = TypeVar("S", TableSpec, ExtractSpec)

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a table or extract job fails, with the original exception as its cause."""

    def __init__(self, layer: str, name: str) -> None:
        super().__init__(f"the {layer} job for {name} failed")
        self.layer = layer
        self.name = name


def run_jobs(
    spark: SparkSession,
    layer: str,
    job: Callable[[S], Manifest],
    specs: Iterable[S],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Manifest]:
    """Run one job per table or extract concurrently.

    A failure aborts the layer with a ``JobFailed`` that identifies the failed job.
    """

    def run_job(spec: S) -> Manifest:
        spark.sparkContext.setJobDescription(f"{layer} {spec.name}")
        start_time = time.monotonic()
        try:
            manifest = job(spec)
        except Exception as error:
            log.error("%s %s failed: %s", layer, spec.name, error)
            raise JobFailed(layer, spec.name) from error
        log.info("%s %s took %.1f s", layer, spec.name, time.monotonic() - start_time)
        return manifest

    return run_concurrently(spark, run_job, specs, max_workers)
