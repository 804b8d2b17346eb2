"""Gold: publish the joined extracts as CSV, with control totals for their consumers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import MAX_CONCURRENT_JOBS
from shelfmill.functions.reporting import TOTAL_TYPE, total
from shelfmill.layers.jobs import GOLD, run_jobs
from shelfmill.operators.frames import summarise
from shelfmill.plans.channels import CATALOG, WEB, sales_lines
from shelfmill.plans.extracts import (
    ALL_EXTRACTS,
    ExtractSpec,
    build_extract,
    estimate_lookup_sizes,
)
from shelfmill.plans.lake import Lake
from shelfmill.sources.csv_files import get_compression_codec, read_csv, write_csv
from shelfmill.sources.editions import new_edition
from shelfmill.sources.files import require_distinct_folders
from shelfmill.sources.receipts import (
    RunAttempt,
    IncompleteOutput,
    Manifest,
    observe_metrics,
    read_manifest,
    write_manifest,
)

WEB_CATALOG = "web_catalog"

log = logging.getLogger(__name__)


def publish_extract(
    rows: DataFrame,
    name: str,
    gold_dir: str,
    *,
    rows_in: int,
    control_amount: str,
    attempt: RunAttempt | None = None,
    verify: bool = False,
    compression: str = "none",
) -> Manifest:
    """Overwrite an extract with ``rows``, recording the row count and control total on write.

    With ``verify``, the new version is read back and checked against both metrics. Consumers see
    the previous version until the new one is published successfully.
    """
    spark = rows.sparkSession
    folder = f"{gold_dir}/{name}"
    observed_df, observation = observe_metrics(rows, amount=total(control_amount))
    with new_edition(spark, folder) as staging_dir:
        write_csv(observed_df, staging_dir, compression=compression)
        rows_out, amount = totals = observation.get["rows"], observation.get["amount"]
        if verify:
            staged_df = read_csv(spark, staging_dir, rows.schema)
            if (
                staged_df.selectExpr("count(*)", total(control_amount)).first()
                != totals
            ):
                raise IncompleteOutput(
                    f"{folder} does not give {rows_out} rows worth {amount}"
                )
        columns = dict(rows.dtypes)
        manifest = Manifest(
            GOLD, name, columns, rows_in, rows_out, attempt or RunAttempt(), str(amount)
        )
        write_manifest(spark, staging_dir, manifest)
    log.info("gold %s: %d rows worth %s written to %s", name, rows_out, amount, folder)
    return manifest


def read_extract_with_manifest(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Manifest]:
    """Return a fully published extract version and its manifest, which provides the schema."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise IncompleteOutput(f"there is no completely published extract in {folder}")
    return read_csv(spark, folder, manifest.schema), manifest


def read_extract(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Read the current version of an extract."""
    return read_extract_with_manifest(spark, f"{gold_dir}/{name}")[0]


def _max_concurrent_extracts(lake: Lake, extracts: Sequence[ExtractSpec]) -> int:
    """Return how many extracts can run concurrently within the broadcast budget.

    Each lookup that cannot be broadcast forces a shuffle of the fact table.
    """
    max_workers = min(len(extracts), MAX_CONCURRENT_JOBS)
    for extract in extracts:
        # An unreadable input fails again in the extract's job, which reports the extract name.
        with suppress(Exception):
            max_workers = min(
                max_workers,
                lake.jobs_within_budget(estimate_lookup_sizes(lake, extract)),
            )
    return max(max_workers, 1)


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    extracts: Iterable[ExtractSpec] = ALL_EXTRACTS,
    attempt: RunAttempt | None = None,
    verify: bool = False,
) -> list[Manifest]:
    """Publish extracts from an existing Silver layer and, with ``verify``, read each one back."""
    require_distinct_folders(spark, silver_dir, gold_dir)
    extracts = list(extracts)
    max_workers = _max_concurrent_extracts(Lake(spark, silver_dir=silver_dir), extracts)
    lake = Lake(spark, silver_dir=silver_dir, concurrent_jobs=max_workers)
    attempt = attempt or RunAttempt()

    def build_and_publish(extract: ExtractSpec) -> Manifest:
        return publish_extract(
            build_extract(lake, extract),
            extract.name,
            gold_dir,
            rows_in=lake.silver_count(extract.fact),
            control_amount=extract.control_amount,
            attempt=attempt,
            verify=verify,
            compression=get_compression_codec(spark),
        )

    return run_jobs(spark, GOLD, build_and_publish, extracts, max_workers)


def compare_web_and_catalog_sales(lake: Lake) -> DataFrame:
    """Aggregate web and catalog line counts, quantity and revenue by billing customer and item.

    A channel's measures are null if the pair has no sales in it. Aggregating the union of both
    tables avoids a many-to-many join, and most of the work happens map-side, before the only
    shuffle.
    """
    measures = {}
    for channel in (WEB, CATALOG):
        channel_filter = f"FILTER (WHERE channel = '{channel.name}')"
        measures |= {
            f"{channel.name}_lines": f"sum(1) {channel_filter}",
            f"{channel.name}_quantity": f"sum(quantity) {channel_filter}",
            f"{channel.name}_net_paid": f"CAST(sum(net_paid) {channel_filter} AS {TOTAL_TYPE})",
        }
    sales_df = sales_lines(lake, (WEB, CATALOG), key_type="string")
    return summarise(sales_df, ["customer_sk", "item_sk"], **measures)


def publish_web_catalog(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> Manifest:
    """Publish the result of ``compare_web_and_catalog_sales`` as the ``web_catalog`` extract."""
    lake = Lake(spark, silver_dir=silver_dir)
    rows_in = lake.silver_count(WEB.sales) + lake.silver_count(CATALOG.sales)
    amount_expr = "coalesce(web_net_paid, 0) + coalesce(catalog_net_paid, 0)"
    return publish_extract(
        compare_web_and_catalog_sales(lake),
        WEB_CATALOG,
        gold_dir,
        rows_in=rows_in,
        control_amount=amount_expr,
        compression=get_compression_codec(spark),
    )
