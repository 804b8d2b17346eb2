"""Streaming join of store returns to their sales, regardless of arrival order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import StreamingQuery

from shelfmill.functions.layout import day_block, day_blocks_around
from shelfmill.functions.parsing import AMOUNT_TYPE
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.joins import JoinSide, join_side
from shelfmill.plans.channels import with_event_date
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import STORE_RETURNS, STORE_SALES
from shelfmill.sources.batch_history import BatchHistory
from shelfmill.sources.batch_table import BatchTable
from shelfmill.streaming.feeds import start

_LINE_KEY = {"ticket_number": "bigint", "item_sk": "bigint"}
_EVENT_COLUMNS = {
    **_LINE_KEY,
    "is_sale": "boolean",
    "event_day": "date",
    "quantity": "int",
    "amount": AMOUNT_TYPE,
    "block": "int",
}
_PAIR_COLUMNS = {
    **_LINE_KEY,
    "sold_day": "date",
    "returned_day": "date",
    "sold_quantity": "int",
    "net_paid": AMOUNT_TYPE,
    "return_quantity": "int",
    "return_amount": AMOUNT_TYPE,
}

log = logging.getLogger(__name__)


class ReturnMatcher:
    """Matches each sales line item to all of its returns within ``window_days``.

    A stream-stream join without a watermark would keep every sale in executor state indefinitely.
    Instead, the required columns are stored in a table partitioned into date blocks, and each
    micro-batch is joined only with the blocks within the window of its event dates.
    """

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 60) -> None:
        self._window_days = window_days
        self._events = BatchHistory(spark, f"{folder}/events", _EVENT_COLUMNS, "block")
        self._pairs = BatchTable(spark, f"{folder}/pairs", _PAIR_COLUMNS)

    def start(
        self,
        sales: DataFrame,
        returns: DataFrame,
        date_lookup: DataFrame,
        checkpoint_path: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start matching the sales and returns streams.

        Rows with no ticket number or no matching date in ``date_lookup`` are dropped.
        """
        sale_events = _events(
            sales, STORE_SALES, "ss_sold_date_sk", "ss_quantity", "ss_net_paid"
        )
        return_events = _events(
            returns,
            STORE_RETURNS,
            "sr_returned_date_sk",
            "sr_return_quantity",
            "sr_return_amt",
        )
        events = with_event_date(
            sale_events.union(return_events), date_lookup, "event", "inner"
        )
        writer = events.selectExpr(
            "*", f"{day_block('unix_date(event_day)')} AS block"
        ).writeStream
        return start(writer.foreachBatch(self._match), checkpoint_path, interval)

    def read(self) -> DataFrame:
        return self._pairs.read().drop("batch_no")

    def _match(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch's events and the sale-return pairs that they complete."""
        if self._pairs.has(batch_no):
            return
        self._events.write(batch_no, batch_df)
        new_df = self._events.read([batch_no]).drop("batch_no")
        pairs = self._pair(new_df, new_df)
        if batch_no:
            candidate_blocks = {
                block
                for batch_block in self._events.partitions(batch_no)
                for block in day_blocks_around(int(batch_block), self._window_days)
            }
            prior_df = self._events.before(batch_no, candidate_blocks)
            pairs = self._pair(new_df, prior_df.union(new_df)).union(
                self._pair(prior_df, new_df)
            )
        pair_count = self._pairs.write(batch_no, pairs)
        log.info("batch %d: %d sales paired with returns", batch_no, pair_count)

    def _pair(
        self, sale_candidates: DataFrame, return_candidates: DataFrame
    ) -> DataFrame:
        join_key = f"struct({', '.join(_LINE_KEY)}) AS line"
        sales = sale_candidates.filter("is_sale").selectExpr(
            join_key,
            "event_day AS sold_day",
            "quantity AS sold_quantity",
            "amount AS net_paid",
        )
        returns = return_candidates.filter("NOT is_sale").selectExpr(
            join_key,
            "event_day AS returned_day",
            "quantity AS return_quantity",
            "amount AS return_amount",
        )
        within_window = datediff("returned_day", "sold_day").between(
            0, self._window_days
        )
        returns_side = JoinSide(returns, "line", "inner", small=False)
        pairs = join_side(
            sales, returns_side, spread_by=["sold_day", "sold_quantity", "net_paid"]
        )
        return pairs.filter(within_window).select("*", "line.*").select(*_PAIR_COLUMNS)


def _events(
    df: DataFrame, spec: TableSpec, date_key: str, quantity: str, amount: str
) -> DataFrame:
    ticket_key, item_key = spec.line_key
    valid_df = (
        Cleanser(df, spec).valid(key_type="bigint").filter(f"{ticket_key} IS NOT NULL")
    )
    return valid_df.selectExpr(
        f"{ticket_key} AS ticket_number",
        f"{item_key} AS item_sk",
        f"{spec is STORE_SALES} AS is_sale",
        f"{date_key} AS event_date_sk",
        f"{quantity} AS quantity",
        f"{amount} AS amount",
    )
