"""A unified view of the three sales channels, with canonical column names and date lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmill.concurrency import run_concurrently
from shelfmill.operators.frames import union_all
from shelfmill.operators.joins import JoinSide, fits_broadcast
from shelfmill.plans import tables
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec

# Composite key that identifies an order line in any channel and links a return to its sale.
LINE_KEY = ("channel", "order_number", "item_sk")

# Columns whose canonical name is not just the source name without the table prefix.
_CANONICAL_NAMES = {
    "ticket_number": "order_number",
    "bill_customer_sk": "customer_sk",
    "bill_hdemo_sk": "hdemo_sk",
    "refunded_customer_sk": "customer_sk",
    "return_amt": "return_amount",
    "account_credit": "store_credit",
}
_SALES_COLUMNS = (
    "order_number",
    "item_sk",
    "customer_sk",
    "hdemo_sk",
    "store_sk",
    "promo_sk",
    "warehouse_sk",
    "ship_mode_sk",
    "sold_date_sk",
    "ship_date_sk",
    "quantity",
    "list_price",
    "sales_price",
    "net_paid",
    "net_profit",
)
_RETURN_COLUMNS = (
    "order_number",
    "item_sk",
    "customer_sk",
    "reason_sk",
    "returned_date_sk",
    "return_quantity",
    "return_amount",
    "net_loss",
)


@dataclass(frozen=True)
class Channel:
    name: str
    sales: TableSpec
    returns: TableSpec


STORE = Channel("store", tables.STORE_SALES, tables.STORE_RETURNS)
CATALOG = Channel("catalog", tables.CATALOG_SALES, tables.CATALOG_RETURNS)
WEB = Channel("web", tables.WEB_SALES, tables.WEB_RETURNS)
CHANNELS = (STORE, CATALOG, WEB)


def get_canonical_column_map(fact: TableSpec) -> dict[str, str]:
    """Map canonical names to a fact table's columns, using the billed or refunded customer."""
    unprefixed = {column.split("_", 1)[1]: column for column in fact.columns}
    return {
        _CANONICAL_NAMES.get(name, name): column for name, column in unprefixed.items()
    }


def _union_fact_lines(
    lake: Lake,
    facts: Mapping[str, TableSpec],
    output_columns: Sequence[str],
    key_type: str,
) -> DataFrame:
    def read_channel(channel: str) -> DataFrame:
        column_map = get_canonical_column_map(facts[channel])
        columns = [
            f"{column_map[name]} AS {name}"
            for name in output_columns
            if name in column_map
        ]
        return lake.silver(facts[channel], key_type).selectExpr(
            f"'{channel}' AS channel", *columns
        )

    return union_all(run_concurrently(lake.spark, read_channel, facts))


def sales_lines(
    lake: Lake, channels: Sequence[Channel] = CHANNELS, key_type: str = "bigint"
) -> DataFrame:
    """Return the channels' Silver sales lines, including duplicates, with ``channel`` first."""
    return _union_fact_lines(
        lake, {c.name: c.sales for c in channels}, _SALES_COLUMNS, key_type
    )


def return_lines(lake: Lake, channels: Sequence[Channel] = CHANNELS) -> DataFrame:
    """Return the channels' Silver return lines, including duplicates, with ``channel`` first."""
    return _union_fact_lines(
        lake, {c.name: c.returns for c in channels}, _RETURN_COLUMNS, "bigint"
    )


def read_date_lookup(lake: Lake) -> DataFrame:
    """Read the lookup from date key (``d_date_sk``) to date (``d_date``), excluding null dates."""
    dates = lake.silver(tables.DATE_DIM).filter("d_date IS NOT NULL")
    return lake.for_lookup(dates, tables.DATE_DIM)


def with_event_date(
    df: DataFrame, dates: DataFrame, event: str, how: str = "left"
) -> DataFrame:
    """Add ``<event>_day`` by looking up ``<event>_date_sk``; an inner join drops unmatched rows."""
    key = f"{event}_date_sk"
    return df.join(
        dates.selectExpr(f"d_date_sk AS {key}", f"d_date AS {event}_day"), key, how
    )


def read_dated_sales(lake: Lake, channels: Sequence[Channel] = CHANNELS) -> DataFrame:
    """Read the sales lines that have a known ``sold_day``."""
    return with_event_date(
        sales_lines(lake, channels), read_date_lookup(lake), "sold", "inner"
    )


def union_sales_and_returns(lake: Lake, dated: bool = True) -> DataFrame:
    """Union all sales and return lines, distinguished by an ``is_sale`` flag.

    If ``dated`` is true, each line gets its ``sold_day`` or ``returned_day``. Grouping the result
    matches sales to returns in a single shuffle with map-side aggregation, whereas a join would
    fan out duplicate lines and send a hot key to one task.
    """
    sales, returns = run_concurrently(
        lake.spark, lambda read: read(lake), (sales_lines, return_lines)
    )
    if dated:
        dates = read_date_lookup(lake)
        sales = with_event_date(sales, dates, "sold")
        returns = with_event_date(returns, dates, "returned")
    return union_all(
        [
            sales.selectExpr("*", "true AS is_sale"),
            returns.selectExpr("*", "false AS is_sale"),
        ]
    )


def build_item_side(lake: Lake, *columns: str, how: str = "inner") -> JoinSide:
    """Build a dimension for ``join_side`` with ``item_sk`` and ``columns`` of every source item.

    The Silver table excludes current versions, so using it would drop most recent sales. Unless
    the whole source is small, the selected columns are measured, as descriptions dominate its size.
    """
    items = lake.cleanser(tables.ITEM).typed(key_type="bigint")
    selected = items.selectExpr("i_item_sk AS item_sk", *columns)
    can_broadcast = lake.is_small(tables.ITEM, raw=True) or fits_broadcast(selected)
    return JoinSide(selected, "item_sk", how, can_broadcast)
