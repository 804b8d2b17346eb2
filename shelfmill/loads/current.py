"""Tables that hold only the current version of each sales line or customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.layout import key_block
from shelfmill.operators.cleanse import Cleanser
from shelfmill.plans.channels import get_canonical_column_map
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import CATALOG_SALES, CUSTOMER
from shelfmill.sources.keyed_table import UpsertTable

CUSTOMER_TIE_BREAKERS = (
    "try_cast(c_current_addr_sk AS bigint)",
    "c_email_address",
    "c_last_name",
)


class LatestRecordsTable:
    """A table of the latest valid record per key, with its Silver columns and ``load_date``.

    Ties on ``load_date`` go to the row with the greatest ``tie_breakers``. An older row never
    overwrites a newer one, so batches can arrive out of order or be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        tie_breakers: tuple[str, ...] = (),
    ) -> None:
        self._spec = spec
        self.table = UpsertTable(
            spark,
            folder,
            columns={**spec.column_types, "load_date": "date"},
            key=spec.key,
            greatest=("load_date", *tie_breakers),
            block=key_block(spec.key[0]),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Cleanse and upsert a batch, dropping invalid rows and rows with a null key."""
        valid_df = Cleanser(batch_df, self._spec).valid("date(load_date) AS load_date")
        self.table.merge(valid_df.dropna(subset=list(self._spec.key)))

    def read(self) -> DataFrame:
        return self.table.read()


def current_sales_lines(
    spark: SparkSession, folder: str, spec: TableSpec = CATALOG_SALES
) -> LatestRecordsTable:
    """Return a table keyed by order and item, where corrected or resent lines replace old ones."""
    column_map = get_canonical_column_map(spec)
    tie_breakers = (column_map["net_paid"], column_map["quantity"])
    return LatestRecordsTable(spark, folder, spec, tie_breakers)


def current_customers(spark: SparkSession, folder: str) -> LatestRecordsTable:
    """Return a table keyed by customer. Newer records overwrite every column, even with nulls."""
    return LatestRecordsTable(spark, folder, CUSTOMER, CUSTOMER_TIE_BREAKERS)
