"""Incremental batch loads into a sales table partitioned by month of sale."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.reporting import month_label, total
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import summarise
from shelfmill.plans.channels import get_canonical_column_map, with_event_date
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import STORE_SALES
from shelfmill.sources.batch_table import BatchTable

log = logging.getLogger(__name__)


class MonthlySales:
    """A Silver sales table partitioned by ``sold_month``.

    Late-arriving lines go to the partition for their month of sale, and lines with no known date
    go to ``unknown``. Load cost scales with the size of the batch, not of the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec = STORE_SALES
    ) -> None:
        self._spec = spec
        self._column = get_canonical_column_map(spec)
        column_types = {**spec.column_types, "sold_month": "string"}
        self._table = BatchTable(spark, folder, column_types, partition_by="sold_month")

    def load(
        self, batch_no: int, batch_df: DataFrame, days: DataFrame, replace: bool = False
    ) -> int:
        """Cleanse and append a batch, and return the number of rows written.

        Sale dates are looked up in the date dimension ``days``. A partially written batch is
        rewritten. A completed batch is skipped as a replay unless ``replace`` is set, which
        overwrites the rows previously loaded under ``batch_no``.
        """
        if self._table.has(batch_no) and not replace:
            log.info("%s batch %d is already loaded", self._spec.name, batch_no)
            return 0
        sales_df = Cleanser(batch_df, self._spec).standardised()
        date_key = f"try_cast({self._column['sold_date_sk']} AS bigint) AS sold_date_sk"
        dated_df = with_event_date(sales_df.selectExpr("*", date_key), days, "sold")
        rows_written = self._table.write(
            batch_no,
            dated_df.selectExpr("*", f"{month_label('sold_day')} AS sold_month"),
        )
        log.info(
            "%s batch %d: %d rows written", self._spec.name, batch_no, rows_written
        )
        return rows_written

    def read(self) -> DataFrame:
        """Return all loaded rows, with ``sold_month`` and ``batch_no``."""
        return self._table.read()

    def totals(self) -> DataFrame:
        """Aggregate line count, quantity and revenue by month and batch."""
        return summarise(
            self.read(),
            ["sold_month", "batch_no"],
            line_count="count(*)",
            quantity=f"sum({self._column['quantity']})",
            net_paid=total(self._column["net_paid"]),
        )
