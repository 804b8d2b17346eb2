"""Streaming aggregation of daily sales totals per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmill.functions.reporting import TOTAL_TYPE, total
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import summarise
from shelfmill.plans.channels import with_event_date
from shelfmill.plans.tables import STORE_SALES
from shelfmill.sources.keyed_table import UpsertTable
from shelfmill.streaming.feeds import start

_COLUMNS = {
    "store_sk": "bigint",
    "sold_day": "date",
    "line_count": "bigint",
    "net_paid": TOTAL_TYPE,
    "late_count": "bigint",
    "late_net_paid": TOTAL_TYPE,
}


class DailyStoreTotals:
    """Line item counts and revenue per store and day.

    Line items loaded more than ``open_days`` after the sale date are aggregated separately as
    late arrivals. Streaming state is one row per store and day, regardless of sales volume.
    """

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 30) -> None:
        self._open_days = open_days
        # Counts increase monotonically, so the row with the highest count is the latest.
        self._table = UpsertTable(
            spark,
            folder,
            _COLUMNS,
            key=("store_sk", "sold_day"),
            greatest=("line_count + late_count",),
            block="year(sold_day)",
        )

    def start(
        self,
        sales_df: DataFrame,
        calendar_df: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating a store sales stream. Rows with no matching calendar date are dropped."""
        cleansed_df = Cleanser(sales_df, STORE_SALES).standardised(
            "load_date", key_type="bigint"
        )
        cleansed_df = cleansed_df.withColumnRenamed("ss_sold_date_sk", "sold_date_sk")
        is_late = f"datediff(load_date, sold_day) > {self._open_days}"
        totals_df = summarise(
            with_event_date(cleansed_df, calendar_df, "sold", "inner"),
            ["ss_store_sk AS store_sk", "sold_day"],
            line_count=f"count_if(NOT {is_late})",
            net_paid=total(f"if({is_late}, 0, ss_net_paid)"),
            late_count=f"count_if({is_late})",
            late_net_paid=total(f"if({is_late}, ss_net_paid, 0)"),
        )
        writer = totals_df.writeStream.outputMode("update").foreachBatch(self._store)
        return start(writer, checkpoint, every)

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        updates_df.persist()
        try:
            self._table.merge(updates_df)
        finally:
            updates_df.unpersist()
