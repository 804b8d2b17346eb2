"""Data quality checks for orphan keys, duplicate keys and incorrect SCD version references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfmill.concurrency import run_concurrently
from shelfmill.operators.frames import create_literal_df, summarise, union_all
from shelfmill.operators.intervals import with_valid_version
from shelfmill.operators.joins import fits_broadcast, join_unsalted
from shelfmill.plans.channels import STORE, read_dated_sales, build_item_side
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import ALL_TABLES, FACTS, ITEM_WITH_CURRENT, TABLES
from shelfmill.sources.scratch import materialised


def orphan_key_report(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Count rows by dimension lookup outcome for each foreign key of the Silver fact tables.

    A key is null, matched, ``cleansed`` (in the source dimension, but dropped by validation)
    or ``unknown``. Rows are pre-aggregated by key value, so each value is joined only once.
    """
    lake = Lake(spark, source_dir, silver_dir)
    foreign_keys = [
        (fact, field) for fact in FACTS for field in fact.fields if field.dimension
    ]
    dimensions = sorted({field.dimension for _, field in foreign_keys})

    def unpivot_foreign_keys(fact: TableSpec) -> DataFrame:
        stack_args = [
            f"{link_id}, {dimensions.index(field.dimension)}, {field.name}"
            for link_id, (spec, field) in enumerate(foreign_keys)
            if spec is fact
        ]
        return lake.silver(fact).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_id, dimension_id, key)"
        )

    def read_dimension_keys(name: str) -> DataFrame:
        keys_df = lake.delivered_keys(TABLES[name])
        return keys_df.selectExpr(f"{dimensions.index(name)} AS dimension_id", "*")

    fact_keys_df = union_all(run_concurrently(spark, unpivot_foreign_keys, FACTS))
    dimension_keys_df = union_all(
        run_concurrently(spark, read_dimension_keys, dimensions)
    )
    joined_df = summarise(
        fact_keys_df, ["link_id", "dimension_id", "key"], uses="count(*)"
    ).join(
        summarise(dimension_keys_df, ["dimension_id", "key"], kept="bool_or(kept)"),
        ["dimension_id", "key"],
        "left",
    )
    conditions = {
        "null_count": "key IS NULL",
        "matched_count": "kept",
        "cleansed_count": "NOT kept",
        "unknown_count": "key IS NOT NULL AND kept IS NULL",
    }
    counts_df = summarise(
        joined_df,
        ["link_id"],
        **{
            name: f"sum(uses) FILTER (WHERE {condition})"
            for name, condition in conditions.items()
        },
    )
    labels_df = create_literal_df(
        spark,
        [
            (link_id, fact.name, field.name)
            for link_id, (fact, field) in enumerate(foreign_keys)
        ],
        "link_id int, table_name string, column_name string",
    )
    return labels_df.join(counts_df, "link_id", "left").drop("link_id").fillna(0)


def _prefilter_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Filter to rows with duplicate keys if those keys can be broadcast, else return all rows."""
    dup_keys_df = materialised(
        summarise(df, key, uses="count(*)").filter("uses > 1").drop("uses")
    )
    return (
        df.join(broadcast(dup_keys_df), key, "left_semi")
        if fits_broadcast(dup_keys_df)
        else df
    )


def repeated_key_report(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Report duplicate keys in the Silver tables, which cause join fan-out.

    Fact keys are formatted as ``<ticket or order number>/<item>``. ``variant_count`` is 1 for
    exact duplicates. Fact tables are prefiltered by key count, so only the few wide rows with a
    duplicate key are compared in full.
    """
    lake = Lake(spark, source_dir, silver_dir)

    def find_duplicate_keys(spec: TableSpec) -> DataFrame:
        key = list(spec.key)
        df = lake.silver(spec).filter(f"{key[0]} IS NOT NULL")
        df = _prefilter_duplicate_keys(df, key) if spec.is_fact else df
        variants_df = summarise(df, df.columns, copies="count(*)")
        counts_df = summarise(
            variants_df, key, row_count="sum(copies)", variant_count="count(*)"
        )
        return counts_df.filter("row_count > 1").selectExpr(
            f"'{spec.name}' AS table_name",
            f"concat_ws('/', {', '.join(key)}) AS key_text",
            "row_count",
            "variant_count",
        )

    return union_all(run_concurrently(spark, find_duplicate_keys, ALL_TABLES))


def item_version_at_sale(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Look up the item version valid on the sale date, for each item and day of store sales.

    ``status`` is ``same``, ``other`` (the lines reference the wrong version) or ``none``.
    """
    lake = Lake(spark, source_dir, silver_dir)
    daily_df = summarise(
        read_dated_sales(lake, [STORE]),
        ["item_sk", "sold_day AS day"],
        line_count="count(*)",
    )
    sales_df = join_unsalted(
        daily_df, build_item_side(lake, "i_item_id AS entity", how="left")
    )
    versions_df = (
        lake.cleanser(ITEM_WITH_CURRENT)
        .standardised(key_type="bigint")
        .selectExpr(
            "i_item_id AS entity",
            "i_item_sk AS version",
            "i_rec_start_date AS valid_from",
            "i_rec_end_date AS valid_to",
        )
    )
    return with_valid_version(sales_df, versions_df).selectExpr(
        "item_sk",
        "day AS sold_day",
        "line_count",
        "version AS valid_item_sk",
        "if(version IS NULL, 'none', if(version = item_sk, 'same', 'other')) AS status",
    )
