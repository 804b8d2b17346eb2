"""Reports on Silver rule violations and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import run_concurrently
from shelfmill.layers.jobs import SILVER
from shelfmill.layers.silver import run_silver_from_sources
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import create_literal_df, summarise, union_all
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import DUPLICATE, TableSpec
from shelfmill.plans.tables import ALL_TABLES, FACTS
from shelfmill.sources.scratch import new_scratch_path, temporary_folder

_QUARANTINE_SCHEMA = "table_name string, order_number bigint, item_sk bigint, load_date date, failed_columns string"


def _summarise_violations(cleanser: Cleanser) -> DataFrame:
    """Return violation lists (``faults``, as ``rule:column,rule:column``) with row counts."""
    spec = cleanser.spec
    rule_exprs = [
        f"if({cleanser.breaks(r)}, '{r.name}:{r.column}', NULL)" for r in spec.rules
    ]
    violations_df = cleanser.rows.selectExpr(
        f"concat_ws(',', {', '.join(rule_exprs)})", "1L"
    )
    if spec.unique_by:
        dup_counts_df = summarise(
            cleanser.valid(), spec.unique_by, copies="count(*) - 1"
        )
        label = f"'{DUPLICATE}:{spec.key[0]}'"
        violations_df = violations_df.union(
            dup_counts_df.filter("copies > 0").selectExpr(label, "copies")
        )
    return violations_df.toDF("faults", "row_count").selectExpr(
        f"'{spec.name}' AS table_name", "*"
    )


def silver_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rule violations by table, rule and column.

    The rules are ``null_key``, ``negative``, ``bad_order`` and ``duplicate``. A row is counted
    for every rule it violates, so a table's total can exceed its number of dropped rows.
    """
    lake = Lake(spark, source_dir)
    violations_df = union_all(
        run_concurrently(
            spark, lambda spec: _summarise_violations(lake.cleanser(spec)), ALL_TABLES
        )
    )
    counts_df = summarise(
        violations_df, ["table_name", "faults"], row_count="sum(row_count)"
    )
    exploded_df = counts_df.selectExpr(
        "*", "explode(split(faults, ',')) AS fault"
    ).filter("fault != ''")
    return summarise(
        exploded_df,
        [
            "table_name",
            "split(fault, ':')[0] AS rule_name",
            "split(fault, ':')[1] AS column_name",
        ],
        row_count="sum(row_count)",
    )


def silver_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise the six fact tables and list each quarantined line with its failed columns.

    The quarantine directories retain all source columns so that the lines can be repaired.
    """
    quarantine_dir = new_scratch_path(spark, "quarantine")
    with temporary_folder(spark, SILVER) as silver_dir:
        load_results = run_silver_from_sources(
            spark, source_dir, silver_dir, FACTS, quarantine_dir=quarantine_dir
        )

    def read_quarantine(spec: TableSpec) -> DataFrame:
        order_col, item_col = spec.line_key
        return spark.read.parquet(f"{quarantine_dir}/{spec.name}").selectExpr(
            f"'{spec.name}' AS table_name",
            f"try_cast({order_col} AS bigint) AS order_number",
            f"try_cast({item_col} AS bigint) AS item_sk",
            "load_date",
            "failed_columns",
        )

    non_empty_specs = [
        spec for spec, result in zip(FACTS, load_results) if result.rows_in
    ]
    if not non_empty_specs:
        return create_literal_df(spark, [], _QUARANTINE_SCHEMA)
    return union_all(run_concurrently(spark, read_quarantine, non_empty_specs))
