"""Type 2 slowly changing dimensions (SCD2): one row per period in which a record was unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, date_sub, lag, lead, row_number, when

from shelfmill.loads.current import CUSTOMER_TIE_BREAKERS
from shelfmill.operators.dedupe import deduplicate_by_key
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import CUSTOMER

TRACKED_CUSTOMER_COLUMNS = (
    "c_current_cdemo_sk",
    "c_current_hdemo_sk",
    "c_current_addr_sk",
    "c_first_name",
    "c_last_name",
    "c_email_address",
)


def build_scd2_history(
    df: DataFrame, key: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Build a Type 2 slowly changing dimension from records with a ``load_date``.

    A version starts on the load date when any tracked column changes and ends the day before the
    next version starts. The current version has a null ``valid_to``. Records are deduplicated by
    key and load date, keeping the one with the greatest ``tie_breakers``, so the window functions
    see at most one row per key and calendar day.
    """
    tracked_cols = [c for c in df.columns if c not in (key, "load_date")]
    window = Window.partitionBy(key).orderBy("load_date")
    changes = (when(~col(c).eqNullSafe(lag(c).over(window)), c) for c in tracked_cols)
    is_update = row_number().over(window) > 1
    versions_df = (
        deduplicate_by_key(df, [key, "load_date"], tie_breakers)
        .withColumn("changed_columns", when(is_update, concat_ws(",", *changes)))
        .filter("changed_columns IS DISTINCT FROM ''")
    )
    return versions_df.select(
        key,
        row_number().over(window).alias("version_no"),
        col("load_date").alias("valid_from"),
        date_sub(lead("load_date").over(window), 1).alias("valid_to"),
        *tracked_cols,
        "changed_columns",
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 history of customer names, addresses and demographics from valid records.

    Supports point-in-time reporting, such as attributing a sale to the address at the time of sale.
    """
    valid_df = Lake(spark, source_dir).cleanser(CUSTOMER).valid("load_date")
    tracked_df = valid_df.select(
        "c_customer_sk", *TRACKED_CUSTOMER_COLUMNS, "load_date"
    )
    return build_scd2_history(tracked_df, "c_customer_sk", CUSTOMER_TIE_BREAKERS)
