"""Products that a customer is likely to buy next.

The model assumes that a customer picks a category in proportion to their past purchases, or
occasionally browses the whole catalogue, and then picks a product by popularity. A product's
score is its expected number of picks.

The top products are computed exactly without scoring every customer-product pair. Products are
ranked by popularity within each ``shelf``: one per category and one for the whole catalogue. Only
the highest-ranked unpurchased products of each shelf the customer has bought from are candidates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfmill.functions.text import ascii_lower
from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import join_side, build_join_side, with_group_aggregate
from shelfmill.operators.ordering import with_running_totals
from shelfmill.plans.channels import read_dated_sales, build_item_side
from shelfmill.plans.lake import Lake
from shelfmill.sources.scratch import materialised

# Weight of catalogue-wide popularity, as an equivalent number of the customer's own purchases.
BROWSING_WEIGHT = 10

_ALL_CATEGORIES = "'*'"
# The ranks of purchased products are stored as bitmasks, one per page of this many ranks.
_PAGE_SIZE = 64


def _rank_products_by_category(
    purchases: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank products per ``shelf`` (zero-based ``place``), with product and shelf buyer counts."""
    buyer_counts = summarise(purchases, ["product_id"], buyers="count(*)")
    categorised = buyer_counts.join(categories, "product_id", "left").selectExpr(
        f"explode(array({_ALL_CATEGORIES}, concat_ws(':', '', category))) AS shelf",
        "product_id",
        "buyers",
        "-buyers AS obscurity",
    )
    ranked = with_running_totals(
        categorised, "shelf", ["obscurity", "product_id"], sums={"rank": "1"}
    )
    rankings = materialised(
        ranked.selectExpr("shelf", "rank - 1 AS place", "product_id", "buyers")
    )
    return materialised(
        with_group_aggregate(
            rankings, "shelf", "sum", "buyers", "shelf_buyers", "place"
        )
    )


def _build_candidate_pages(
    purchases: DataFrame, rankings: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first and later pages that may contain a customer's ``top`` unpurchased products.

    If a customer has ``bought`` n products in a ranking, these lie within its first n + ``top``
    ranks. Most customers only need the first page, so its ``mask`` is aggregated with the count.
    """
    group_keys = ["customer_sk", "shelf"]
    rank_side = build_join_side(
        rankings.select("product_id", "shelf", "place"), "product_id"
    )
    rank_bits = join_side(purchases, rank_side, spread_by=["customer_sk"]).selectExpr(
        *group_keys,
        f"place div {_PAGE_SIZE} AS page",
        f"shiftleft(1L, int(place % {_PAGE_SIZE})) AS bit",
    )
    first_pages = materialised(
        summarise(
            rank_bits,
            group_keys,
            bought="count(*)",
            mask="bit_or(if(page = 0, bit, 0))",
        )
    )
    last_page = f"(bought + {top - 1}) div {_PAGE_SIZE}"
    multi_page = first_pages.filter(f"{last_page} > 0")
    masks = summarise(
        rank_bits.join(multi_page, group_keys, "left_semi"),
        [*group_keys, "page"],
        mask="bit_or(bit)",
    )
    later_pages = multi_page.selectExpr(
        *group_keys, "bought", f"explode(sequence(1L, {last_page})) AS page"
    )
    later_pages = later_pages.join(masks, [*group_keys, "page"], "left").fillna(
        {"mask": 0}
    )
    return first_pages.selectExpr("*", "0L AS page"), materialised(later_pages)


def _explode_unpurchased_ranks(pages: DataFrame, top: int) -> DataFrame:
    """Explode each page into one ``place`` for each of the first ``top`` unset bits in its mask."""
    last_bit = f"least(bit_count(mask) + {top}, {_PAGE_SIZE}) - 1"
    lower_unset_bits = "bit_count(~mask & ~shiftleft(-1L, bit))"
    return (
        pages.selectExpr("*", f"explode(sequence(0, {last_bit})) AS bit")
        .filter(f"getbit(mask, bit) = 0 AND {lower_unset_bits} < {top}")
        .selectExpr("*", f"page * {_PAGE_SIZE} + bit AS place")
    )


def _candidates(pages: DataFrame, rankings: DataFrame, top: int) -> DataFrame:
    """Look up the products at unpurchased ranks. The join is heavily skewed towards a few ranks."""
    join_key = "concat_ws(' ', place, shelf) AS slot"
    candidate_ranks = _explode_unpurchased_ranks(pages, top).selectExpr(
        "customer_sk", "shelf", "bought", join_key
    )
    product_side = build_join_side(
        rankings.selectExpr(join_key, "product_id", "buyers", "shelf_buyers"), "slot"
    )
    return join_side(candidate_ranks, product_side, spread_by=["customer_sk"])


def recommend(purchases: DataFrame, categories: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products for each customer, among those that only others have bought.

    ``purchases`` has ``customer_sk`` and ``product_id``; ``categories`` has at most one row per
    ``product_id``, with its ``category``. Ties are broken by ascending product id.
    """
    purchases = materialised(purchases.distinct())
    global_weight = BROWSING_WEIGHT / max(purchases.count(), 1)
    rankings = _rank_products_by_category(purchases, categories)
    first_pages, later_pages = _build_candidate_pages(purchases, rankings, top)
    # First-page rankings do not grow with the catalogue, so they stay small enough to broadcast.
    first_page_candidates = _candidates(
        first_pages, rankings.filter(f"place < {_PAGE_SIZE}"), top
    )
    category_weight = expr(f"if(shelf = {_ALL_CATEGORIES}, 0, bought / shelf_buyers)")
    scored = summarise(
        first_page_candidates.unionByName(_candidates(later_pages, rankings, top)),
        ["customer_sk", "product_id"],
        score=F.max(col("buyers") * (category_weight + global_weight)),
    )
    rank = (
        "row_number() OVER (PARTITION BY customer_sk ORDER BY score DESC, product_id)"
    )
    ranked = scored.selectExpr(
        "customer_sk", f"{rank} AS rec_rank", "product_id", "score"
    )
    return ranked.filter(f"rec_rank <= {top}")


def item_recommendations(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    trained_before: date = date(2023, 7, 1),
    top: int = 10,
) -> DataFrame:
    """Recommend new products per customer from all channels' sales before ``trained_before``."""
    lake = Lake(spark, source_dir, silver_dir)
    item_side = build_item_side(lake, "i_item_id AS product_id", "i_category")
    sales = read_dated_sales(lake).filter(col("sold_day") < trained_before)
    sales_lines = join_side(sales, item_side, spread_by=["order_number", "customer_sk"])
    purchases = sales_lines.selectExpr("customer_sk", "product_id").filter(
        "product_id IS NOT NULL"
    )
    categories = summarise(
        item_side.rows, ["product_id"], category=f"min({ascii_lower('i_category')})"
    )
    return recommend(purchases, categories, top)
