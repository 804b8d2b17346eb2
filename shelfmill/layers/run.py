"""Run the Bronze, Silver and Gold layers in order, with support for resuming after a failure."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import run_concurrently
from shelfmill.layers.bronze import run_bronze
from shelfmill.layers.gold import run_gold
from shelfmill.layers.jobs import BRONZE, GOLD, SILVER
from shelfmill.layers.silver import run_silver, run_silver_from_sources
from shelfmill.operators.frames import create_literal_df
from shelfmill.plans.extracts import ALL_EXTRACTS
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import TABLES
from shelfmill.settings import Settings
from shelfmill.sources.csv_files import read_csv
from shelfmill.sources.files import require_distinct_folders
from shelfmill.sources.receipts import RunAttempt, Manifest, read_manifest
from shelfmill.sources.scratch import temporary_folder
from shelfmill.sources.silver_store import SilverStore

OutputKey = tuple[str, str]

log = logging.getLogger(__name__)


def get_output_folders(settings: Settings) -> dict[OutputKey, str]:
    """Return each output's folder, keyed by (layer, name) and ordered by layer."""
    layers = [
        (BRONZE, settings.own_bronze_dir, settings.tables),
        (SILVER, settings.silver_dir, settings.tables),
        (GOLD, settings.gold_dir, ALL_EXTRACTS),
    ]
    return {
        (layer, spec.name): f"{folder}/{spec.name}"
        for layer, folder, specs in layers
        if folder
        for spec in specs
    }


def read_output_manifests(spark: SparkSession, settings: Settings) -> list[Manifest]:
    """Read the manifests of all completed outputs, regardless of which run wrote them."""
    folders = get_output_folders(settings).values()
    return [
        m
        for m in run_concurrently(spark, lambda f: read_manifest(spark, f), folders)
        if m
    ]


def recount(spark: SparkSession, settings: Settings, manifest: Manifest) -> int:
    """Read an output back and count its rows, for reconciliation against its manifest."""
    if manifest.layer == SILVER:
        return (
            SilverStore(spark, settings.silver_dir).read(TABLES[manifest.name]).count()
        )
    folder = get_output_folders(settings)[manifest.layer, manifest.name]
    return read_csv(spark, folder, manifest.schema).count()


def load_silver(
    spark: SparkSession,
    settings: Settings,
    tables: Iterable[TableSpec],
    attempt: RunAttempt | None = None,
) -> list[Manifest]:
    """Load Silver tables from Bronze, or from the raw sources if Bronze is not configured."""
    common_args = (settings.silver_dir, tables, attempt, settings.quarantine_dir)
    if settings.bronze_dir:
        return run_silver(
            spark, settings.bronze_dir, *common_args, foreign=settings.foreign_bronze
        )
    return run_silver_from_sources(spark, settings.source_dir, *common_args)


class _RunProgress:
    """Tracks the outputs that a run has completed."""

    def __init__(self, manifests: Iterable[Manifest]) -> None:
        self.receipts: dict[OutputKey, Manifest] = {}
        self.add(manifests)

    def add(self, manifests: Iterable[Manifest]) -> None:
        self.receipts |= {
            (manifest.layer, manifest.name): manifest for manifest in manifests
        }

    def lacks(self, output: OutputKey, *inputs: OutputKey) -> bool:
        """Return whether an output is missing or older than any of its non-empty inputs."""
        if output not in self.receipts:
            return True
        output_attempt = self.receipts[output].attempt.number
        upstream = (self.receipts[key] for key in inputs if key in self.receipts)
        return any(m.rows_in and m.attempt.number > output_attempt for m in upstream)


def run_layers(
    spark: SparkSession, settings: Settings, run_id: str | None = None
) -> list[Manifest]:
    """Run all layers and return the manifest of every output.

    A failed job raises ``JobFailed`` and no downstream layer starts. Rerun with the same
    ``run_id``, such as the business date, to process only the remaining outputs. Progress is
    read from the manifests in the output folders, so any process can resume a run.
    """
    require_distinct_folders(spark, *settings.folders)
    existing_manifests = read_output_manifests(spark, settings) if run_id else []
    progress = _RunProgress(m for m in existing_manifests if m.attempt.run_id == run_id)
    last_attempt = max(
        (m.attempt.number for m in progress.receipts.values()), default=0
    )
    attempt = RunAttempt(run_id, last_attempt + 1) if run_id else RunAttempt()
    log.info("run %s, attempt %d", attempt.run_id, attempt.number)

    if settings.own_bronze_dir:
        to_ingest = [t for t in settings.tables if progress.lacks((BRONZE, t.name))]
        progress.add(
            run_bronze(
                spark, settings.source_dir, settings.bronze_dir, to_ingest, attempt
            )
        )

    to_load = [
        t for t in settings.tables if progress.lacks((SILVER, t.name), (BRONZE, t.name))
    ]
    progress.add(load_silver(spark, settings, to_load, attempt))

    to_publish = [
        extract
        for extract in ALL_EXTRACTS
        if progress.lacks(
            (GOLD, extract.name), *((SILVER, t.name) for t in extract.inputs)
        )
    ]
    progress.add(
        run_gold(spark, settings.silver_dir, settings.gold_dir, to_publish, attempt)
    )
    return [progress.receipts[output] for output in get_output_folders(settings)]


def build_settings_for_folder(source_dir: str, base_dir: str) -> Settings:
    """Build settings that store each layer in a subfolder of ``base_dir``."""
    return Settings(
        source_dir=source_dir,
        bronze_dir=f"{base_dir}/{BRONZE}",
        silver_dir=f"{base_dir}/{SILVER}",
        gold_dir=f"{base_dir}/{GOLD}",
    )


def full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all layers in a temporary folder and report rows in and out for all 48 outputs."""
    with temporary_folder(spark, "run") as temp_dir:
        manifests = run_layers(spark, build_settings_for_folder(source_dir, temp_dir))
    return create_literal_df(
        spark,
        [(m.layer, m.name, m.rows_in, m.rows_out) for m in manifests],
        "layer string, table_name string, rows_in bigint, rows_out bigint",
    )
