"""Gold extracts: each channel's sales and returns, joined to their dimensions.

Foreign keys that are required in Silver use inner joins, so unmatched rows are dropped; optional
keys use left joins. Sales and returns are joined to each other on ticket or order number and item.
Duplicate join keys on any side cause row fan-out, except in a ``complete`` extract.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfmill.concurrency import run_concurrently
from shelfmill.operators.dedupe import deduplicate_by_key
from shelfmill.operators.frames import summarise, union_all
from shelfmill.operators.joins import (
    JoinSide,
    find_hot_keys,
    join_large_dimensions,
    join_broadcast_sides,
    salted_join,
)
from shelfmill.operators.popular import SplitSide, split_by_key_frequency
from shelfmill.operators.sieve import split_by_bloom_filter
from shelfmill.plans import tables
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.scratch import has_scratch, materialised


@dataclass(frozen=True)
class Lookup:
    """Columns that an extract selects from the dimension referenced by ``key``.

    Attributes:
        columns: Pairs of (output column name, dimension column name).
        onward: A foreign key in that dimension. If set, columns come from the table it references.
    """

    key: str
    columns: tuple[tuple[str, str], ...]
    onward: str | None = None


@dataclass(frozen=True)
class ExtractSpec:
    """Definition of a Gold extract.

    Attributes:
        fact: The driving fact table. All of its columns are published.
        counterpart: The returns table for a sales fact, or the sales table for a returns fact.
        control_amount: The column summed as a control total, so consumers can reconcile loads.
        complete: Publish every fact row exactly once, using left joins and aggregated
            counterpart rows. Items come from ``item_current`` and customers from
            ``customer_latest``; other dimensions are deduplicated, keeping the greatest values.
    """

    name: str
    fact: TableSpec
    lookups: tuple[Lookup, ...]
    counterpart: TableSpec
    counterpart_columns: tuple[str, ...]
    control_amount: str
    complete: bool = False

    def path(self, lookup: Lookup) -> list[TableSpec]:
        """Return the dimensions on a lookup's join path."""
        path = [tables.TABLES[self.fact.field(lookup.key).dimension]]
        if self.complete and path[0].name in tables.DERIVED_TABLES:
            return [tables.DERIVED_TABLES[path[0].name]]
        if lookup.onward:
            path.append(tables.TABLES[path[0].field(lookup.onward).dimension])
        return path

    @property
    def inputs(self) -> list[TableSpec]:
        """The Silver tables that the extract reads."""
        dimensions = [spec for lookup in self.lookups for spec in self.path(lookup)]
        return list(dict.fromkeys([self.fact, self.counterpart, *dimensions]))

    @property
    def party_keys(self) -> list[str]:
        """The customer, demographics and address keys, shared by all line items of an order."""
        dimensions = tables.PARTY_KEYS.values()
        return [
            field.name for field in self.fact.fields if field.dimension in dimensions
        ]

    @property
    def columns(self) -> list[str]:
        """The output columns, in order."""
        lookup_columns = [name for lookup in self.lookups for name, _ in lookup.columns]
        return [*self.fact.columns, *lookup_columns, *self.counterpart_columns]


def _lookup(
    key: str, *columns: str, role: str = "", onward: str | None = None
) -> Lookup:
    prefix = f"{role}_" if role else ""
    return Lookup(key, tuple((prefix + column, column) for column in columns), onward)


def _date_lookup(prefix: str, event: str) -> Lookup:
    return Lookup(f"{prefix}_{event}_date_sk", ((f"{event}_date", "d_date"),))


def _item_lookup(prefix: str) -> Lookup:
    columns = ("i_item_id", "i_product_name", "i_brand", "i_class", "i_category")
    return _lookup(f"{prefix}_item_sk", *columns)


def _store_lookups(prefix: str, household_lookup: Lookup) -> list[Lookup]:
    return [
        _lookup(
            f"{prefix}_customer_sk", "c_customer_id", "c_first_name", "c_last_name"
        ),
        _lookup(
            f"{prefix}_cdemo_sk",
            "cd_gender",
            "cd_marital_status",
            "cd_education_status",
        ),
        household_lookup,
        _lookup(f"{prefix}_addr_sk", "ca_state", "ca_country"),
        _lookup(f"{prefix}_store_sk", "s_store_name", "s_state"),
    ]


def _party_lookups(prefix: str, role: str) -> list[Lookup]:
    return [
        _lookup(f"{prefix}_{role}_customer_sk", "c_customer_id", role=role),
        _lookup(f"{prefix}_{role}_cdemo_sk", "cd_gender", role=role),
        _lookup(f"{prefix}_{role}_hdemo_sk", "hd_income_band_sk", role=role),
        _lookup(f"{prefix}_{role}_addr_sk", "ca_state", role=role),
    ]


def _catalog(prefix: str) -> list[Lookup]:
    return [
        _lookup(f"{prefix}_call_center_sk", "cc_name"),
        _lookup(f"{prefix}_catalog_page_sk", "cp_department", "cp_catalog_number"),
    ]


def _shipping_lookups(prefix: str) -> list[Lookup]:
    return [
        _lookup(f"{prefix}_ship_mode_sk", "sm_type", "sm_carrier"),
        _lookup(f"{prefix}_warehouse_sk", "w_warehouse_name"),
    ]


SALES = ExtractSpec(
    "sales",
    tables.STORE_SALES,
    (
        _date_lookup("ss", "sold"),
        _item_lookup("ss"),
        *_store_lookups(
            "ss",
            _lookup(
                "ss_hdemo_sk",
                "ib_lower_bound",
                "ib_upper_bound",
                onward="hd_income_band_sk",
            ),
        ),
    ),
    tables.STORE_RETURNS,
    ("sr_returned_date_sk", "sr_return_quantity", "sr_return_amt", "sr_net_loss"),
    control_amount="ss_net_paid",
)

RETURNS = ExtractSpec(
    "returns",
    tables.STORE_RETURNS,
    (
        _date_lookup("sr", "returned"),
        _item_lookup("sr"),
        *_store_lookups("sr", _lookup("sr_hdemo_sk", "hd_income_band_sk")),
        _lookup("sr_reason_sk", "r_reason_desc"),
    ),
    tables.STORE_SALES,
    ("ss_sold_date_sk", "ss_quantity", "ss_sales_price", "ss_net_paid"),
    control_amount="sr_return_amt",
)

SALES_WEB = ExtractSpec(
    "sales_web",
    tables.WEB_SALES,
    (
        _date_lookup("ws", "sold"),
        _date_lookup("ws", "ship"),
        _item_lookup("ws"),
        *_party_lookups("ws", "bill"),
        *_party_lookups("ws", "ship"),
        _lookup("ws_web_page_sk", "wp_web_page_id", "wp_type"),
        _lookup("ws_web_site_sk", "web_name"),
        *_shipping_lookups("ws"),
    ),
    tables.WEB_RETURNS,
    ("wr_returned_date_sk", "wr_return_quantity", "wr_return_amt", "wr_net_loss"),
    control_amount="ws_net_paid",
)

RETURNS_WEB = ExtractSpec(
    "returns_web",
    tables.WEB_RETURNS,
    (
        _date_lookup("wr", "returned"),
        _item_lookup("wr"),
        *_party_lookups("wr", "refunded"),
        *_party_lookups("wr", "returning"),
        _lookup("wr_web_page_sk", "wp_web_page_id", "wp_type"),
        _lookup("wr_reason_sk", "r_reason_desc"),
    ),
    tables.WEB_SALES,
    ("ws_sold_date_sk", "ws_quantity", "ws_sales_price", "ws_net_paid"),
    control_amount="wr_return_amt",
)

SALES_CATALOG = ExtractSpec(
    "sales_catalog",
    tables.CATALOG_SALES,
    (
        _date_lookup("cs", "sold"),
        _date_lookup("cs", "ship"),
        _item_lookup("cs"),
        *_party_lookups("cs", "bill"),
        *_party_lookups("cs", "ship"),
        *_catalog("cs"),
        *_shipping_lookups("cs"),
    ),
    tables.CATALOG_RETURNS,
    ("cr_returned_date_sk", "cr_return_quantity", "cr_return_amount", "cr_net_loss"),
    control_amount="cs_net_paid",
)

RETURNS_CATALOG = ExtractSpec(
    "returns_catalog",
    tables.CATALOG_RETURNS,
    (
        _date_lookup("cr", "returned"),
        _item_lookup("cr"),
        *_party_lookups("cr", "refunded"),
        *_party_lookups("cr", "returning"),
        *_catalog("cr"),
        *_shipping_lookups("cr"),
        _lookup("cr_reason_sk", "r_reason_desc"),
    ),
    tables.CATALOG_SALES,
    ("cs_sold_date_sk", "cs_quantity", "cs_sales_price", "cs_net_paid"),
    control_amount="cr_return_amount",
)

SALES_COMPLETE = replace(SALES, name="sales_complete", complete=True)

# Extracts published by a full run. Any others are published on demand.
ALL_EXTRACTS = (SALES, RETURNS, SALES_WEB, RETURNS_WEB, SALES_CATALOG, RETURNS_CATALOG)
EXTRACTS = {extract.name: extract for extract in (*ALL_EXTRACTS, SALES_COMPLETE)}


def estimate_lookup_sizes(lake: Lake, extract: ExtractSpec) -> list[float]:
    """Estimate an upper bound on the in-memory size of each lookup, in bytes."""

    def estimate_size(lookup: Lookup) -> float:
        dimension, *outriggers = extract.path(lookup)
        selected_columns = (
            [lookup.onward] if outriggers else [column for _, column in lookup.columns]
        )
        dimension_bytes = lake.memory_size(
            dimension, [*dimension.key, *selected_columns]
        )
        return dimension_bytes + sum(map(lake.memory_size, outriggers))

    return run_concurrently(lake.spark, estimate_size, extract.lookups)


def build_dimension_sides(
    lake: Lake, extract: ExtractSpec, key_type: str
) -> list[JoinSide]:
    """Build a column-pruned join side for each lookup, flagged for broadcast if it fits."""
    sizes = estimate_lookup_sizes(lake, extract)
    broadcast_by_lookup = dict(
        zip(extract.lookups, lake.choose_broadcasts(sizes), strict=True)
    )

    def build_side(lookup: Lookup) -> JoinSide:
        dimension, *outriggers = extract.path(lookup)
        dimension_df = lake.silver(dimension, key_type)
        should_broadcast = broadcast_by_lookup[lookup]
        for outrigger in outriggers:
            outrigger_df = lake.for_lookup(lake.silver(outrigger, key_type), outrigger)
            dimension_df = dimension_df.join(
                outrigger_df,
                dimension_df[lookup.onward] == outrigger_df[outrigger.key[0]],
            )
        dimension_df = dimension_df.selectExpr(
            f"{dimension.key[0]} AS {lookup.key}",
            *(f"{column} AS {name}" for name, column in lookup.columns),
        )
        if extract.complete:
            return JoinSide(
                deduplicate_by_key(dimension_df, [lookup.key]),
                lookup.key,
                "left",
                should_broadcast,
            )
        join_type = "inner" if extract.fact.field(lookup.key).required else "left"
        return JoinSide(dimension_df, lookup.key, join_type, should_broadcast)

    return run_concurrently(lake.spark, build_side, extract.lookups)


def read_counterpart_lines(
    lake: Lake, extract: ExtractSpec, key_type: str
) -> DataFrame:
    """Read the counterpart's output columns, with its line key aliased to match the fact table."""
    key_pairs = zip(extract.counterpart.line_key, extract.fact.line_key)
    counterpart_df = lake.silver(extract.counterpart, key_type).selectExpr(
        *(
            f"{counterpart_key} AS {fact_key}"
            for counterpart_key, fact_key in key_pairs
        ),
        *extract.counterpart_columns,
    )
    if not extract.complete:
        return counterpart_df
    date_key = extract.counterpart.event_date_key
    aggregations = {name: f"sum({name})" for name in extract.counterpart_columns}
    aggregations[date_key] = f"CAST(min(try_cast({date_key} AS bigint)) AS {key_type})"
    # Materialise the aggregate so its size is known and AQE can split skewed join partitions.
    return materialised(
        summarise(counterpart_df, extract.fact.line_key, **aggregations)
    )


def _join_counterparts(
    lake: Lake, extract: ExtractSpec, fact_df: DataFrame
) -> DataFrame:
    """Left join fact rows to their matching returns or sales.

    For a small fact table, a broadcast semi join on its keys limits the shuffle of a large
    counterpart to matching rows. Otherwise, the larger table is pre-filtered with a Bloom filter
    on the smaller table's keys: most sales have no return and can skip the shuffle.
    """
    line_key = list(extract.fact.line_key)
    counterpart_df = read_counterpart_lines(lake, extract, "string")
    if lake.has_few_rows(extract.fact):
        if not lake.has_few_rows(extract.counterpart):
            key_hashes_df = broadcast(
                fact_df.select(xxhash64(*line_key).alias("wanted"))
            )
            counterpart_df = counterpart_df.join(
                key_hashes_df, xxhash64(*line_key) == col("wanted"), "left_semi"
            )
        return fact_df.join(counterpart_df, line_key, "left")

    counterpart_df = counterpart_df.dropna(subset=line_key)
    fact_count, counterpart_count = map(
        lake.silver_count, (extract.fact, extract.counterpart)
    )
    if fact_count <= counterpart_count:
        counterpart_df, _ = split_by_bloom_filter(
            counterpart_df, fact_df, line_key, fact_count, lake.largest_broadcast
        )
        return _join_counterparts_salted(extract, fact_df, counterpart_df)
    candidates_df, unmatched_df = split_by_bloom_filter(
        fact_df, counterpart_df, line_key, counterpart_count, lake.largest_broadcast
    )
    return union_all(
        [
            unmatched_df,
            _join_counterparts_salted(extract, candidates_df, counterpart_df),
        ]
    )


def _join_counterparts_salted(
    extract: ExtractSpec, fact_df: DataFrame, counterpart_df: DataFrame
) -> DataFrame:
    """Left join on the line key, salting hot keys such as a placeholder ticket and item."""
    join_key = struct(*extract.fact.line_key).alias("line")
    side = JoinSide(
        counterpart_df.select(join_key, *extract.counterpart_columns),
        "line",
        "left",
        small=False,
    )
    hot_keys = find_hot_keys(fact_df.select(join_key), ["line"])["line"]
    salt_columns = [
        extract.fact.event_date_key,
        extract.control_amount,
        extract.party_keys[0],
    ]
    return salted_join(
        fact_df.select("*", join_key), side, hot_keys, salt_columns
    ).drop("line")


def _split_item_side(
    lake: Lake, extract: ExtractSpec, sides: list[JoinSide], fact_df: DataFrame
) -> SplitSide | None:
    """Split the item dimension by key frequency if only part of it can be broadcast."""
    (item_side,) = (side for side in sides if side.key in extract.fact.line_key)
    if item_side.small or not has_scratch(lake.spark):
        return None
    max_bytes = lake.spare_broadcast(estimate_lookup_sizes(lake, extract))
    return (
        split_by_key_frequency(item_side, fact_df, max_bytes) if max_bytes > 0 else None
    )


def build_extract(lake: Lake, extract: ExtractSpec) -> DataFrame:
    """Build the DataFrame for an extract.

    Shuffle joins run first, so columns added by broadcast joins are not shuffled.
    """
    line_key = list(extract.fact.line_key)
    sides = build_dimension_sides(lake, extract, "string")
    fact_df = lake.silver(extract.fact, "string")
    joined_df = _join_counterparts(lake, extract, fact_df)
    if item_split := _split_item_side(lake, extract, sides, fact_df):
        sides = [side for side in sides if side is not item_split.side]
        joined_df = item_split.join_rare(joined_df, spread_by=line_key)
    joined_df = join_large_dimensions(
        joined_df,
        sides,
        spread_by=line_key,
        recurring=extract.party_keys,
        keys_from=fact_df,
    )
    if item_split:
        joined_df = item_split.join_popular(joined_df)
    return join_broadcast_sides(joined_df, sides).selectExpr(*extract.columns)
