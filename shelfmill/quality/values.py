"""Data quality reports on source values, before any rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import run_concurrently
from shelfmill.functions.text import as_text, trimmed
from shelfmill.operators.frames import create_literal_df, ensure_parallelism, union_all
from shelfmill.operators.profiling import profile_columns
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import ALL_TABLES, BIRTH_DATE_PARTS, CUSTOMER

_CAST_LOSS_SCHEMA = (
    "table_name string, column_name string, "
    "missing_count bigint, unreadable_count bigint, readable_count bigint"
)


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source column: row count, null count, exact distinct count and max length.

    Values are profiled in their Bronze string form, before any rule is applied.
    """
    lake = Lake(spark, source_dir)

    def read_table(spec: TableSpec) -> DataFrame:
        return ensure_parallelism(lake.raw(spec)) if spec.is_fact else lake.raw(spec)

    source_dfs = run_concurrently(spark, read_table, ALL_TABLES)
    return profile_columns({spec.name: df for spec, df in zip(ALL_TABLES, source_dfs)})


def cast_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cast failures for each string column that Silver parses as a number or date.

    Lenient casting silently converts these values to null or 0. Values missing in the source are
    counted separately. All source rows are included, whether or not Silver keeps them.
    """
    lake = Lake(spark, source_dir)

    def count_cast_failures(spec: TableSpec) -> DataFrame | None:
        cleanser = lake.cleanser(spec)
        structs = []
        for field in filter(cleanser.is_parsed, spec.fields):
            # A string that starts with a visible character is not blank, so skip trimming it.
            present_expr = f"count_if({field.source} >= '!' OR {trimmed(field.source)} IS NOT NULL)"
            parsed_expr = f"count({cleanser.read(field)})"
            structs.append(
                f"struct('{spec.name}' AS table_name, '{field.source}' AS column_name, "
                f"count(*) - {present_expr} AS missing_count, "
                f"{present_expr} - {parsed_expr} AS unreadable_count, {parsed_expr} AS readable_count)"
            )
        return (
            cleanser.rows.selectExpr(f"inline(array({', '.join(structs)}))")
            if structs
            else None
        )

    typed_specs = [
        spec for spec in ALL_TABLES if set(spec.column_types.values()) != {"string"}
    ]
    report_dfs = [
        df
        for df in run_concurrently(spark, count_cast_failures, typed_specs)
        if df is not None
    ]
    return (
        union_all(report_dfs)
        if report_dfs
        else create_literal_df(spark, [], _CAST_LOSS_SCHEMA)
    )


def customer_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date of birth and its validation status for every source customer record.

    ``dob_status`` is ``missing`` if day, month or year is absent, ``invalid`` if they do not
    form a valid date with a four-digit year, and ``ok`` otherwise.
    """
    cleanser = Lake(spark, source_dir).cleanser(CUSTOMER)
    part_exprs = [as_text(cleanser.rows.schema[part]) for part in BIRTH_DATE_PARTS]
    customers_df = cleanser.typed(
        f"concat({', '.join(part_exprs)}) IS NULL AS incomplete"
    )
    status_expr = "CASE WHEN incomplete THEN 'missing' WHEN dob IS NULL THEN 'invalid' ELSE 'ok' END"
    return customers_df.selectExpr(
        "c_customer_sk", "dob", f"{status_expr} AS dob_status"
    )
