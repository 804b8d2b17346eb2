"""Recovery of lines rejected by Silver, by filling null keys from lines of the same ticket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, isnull, when

from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import summarise
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import STORE_SALES
from shelfmill.sources.raw import read_source
from shelfmill.sources.scratch import materialised

# The keys that are the same on every line of a store ticket.
TICKET_KEYS = (
    "ss_sold_date_sk",
    "ss_customer_sk",
    "ss_cdemo_sk",
    "ss_hdemo_sk",
    "ss_addr_sk",
    "ss_store_sk",
)


def recover_lines(
    source_df: DataFrame, fact: TableSpec, order_keys: Sequence[str]
) -> DataFrame:
    """Fill null ``order_keys`` from the same order and return the lines that become valid.

    A key is filled only if all of its non-null values in the order agree. The result has the
    Silver columns plus ``repaired_columns``, and contains no lines that are already in Silver.
    """
    order_col = fact.line_key[0]
    has_null_key = " OR ".join(f"{key} IS NULL" for key in order_keys)
    orders_df = summarise(
        source_df.filter(f"{order_col} IS NOT NULL"),
        [order_col],
        needed=f"bool_or({has_null_key})",
        **{
            f"agreed_{key}": f"if(min({key}) = max({key}), min({key}), NULL)"
            for key in order_keys
        },
    )
    null_key_names = concat_ws(
        ",", *(when(isnull(key), key) for key in sorted(order_keys))
    )
    # Materialise the orders so that AQE has accurate size statistics and can split a skewed order.
    repaired_df = (
        source_df.filter(has_null_key)
        .join(materialised(orders_df.filter("needed")), order_col)
        .withColumn("repaired_columns", null_key_names)
        .withColumns({key: coalesce(key, f"agreed_{key}") for key in order_keys})
    )
    return Cleanser(repaired_df, fact).valid("repaired_columns")


def recovered_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover rejected store sales by filling date, customer or store keys from their ticket."""
    return recover_lines(
        read_source(spark, source_dir, STORE_SALES.name), STORE_SALES, TICKET_KEYS
    )
