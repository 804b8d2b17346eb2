"""Customer deduplication and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import ascii_lower
from shelfmill.operators.components import connected_components
from shelfmill.operators.frames import summarise, union_all
from shelfmill.operators.joins import with_group_aggregate
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import CUSTOMER, RECORD_PRECEDENCE


def customer_latest_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate by customer key, keeping the valid record with the latest first sale date.

    Joining this instead of the Silver table avoids fan-out of fact rows. ``record_count`` is the
    customer's number of valid records before deduplication.
    """
    latest_df = summarise(
        Lake(spark, source_dir)
        .cleanser(CUSTOMER)
        .valid("load_date", key_type="bigint"),
        ["c_customer_sk"],
        winner=f"max(struct({', '.join(RECORD_PRECEDENCE)}))",
        record_count="count(*)",
    )
    return latest_df.selectExpr("*", "winner.*").selectExpr(
        *(f"string({key}) AS {key}" for key in CUSTOMER.unique_by),
        "load_date",
        "record_count",
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts that share an email address or login, directly or transitively.

    All source records are used, and matching ignores ASCII case. ``cluster_id`` is the minimum
    key in the cluster. Accounts that share an identifier are linked to their minimum key rather
    than pairwise, so a placeholder address adds only one edge per account.
    """
    source_df = Lake(spark, source_dir).cleanser(CUSTOMER).typed(key_type="bigint")
    customers_df = source_df.filter("c_customer_sk IS NOT NULL")
    ids_sql = f"'mail:' || {ascii_lower('c_email_address')}, 'login:' || {ascii_lower('c_login')}"
    ids_df = customers_df.selectExpr(
        "c_customer_sk AS node", f"explode(array({ids_sql})) AS handle"
    )
    edges_df = with_group_aggregate(
        ids_df.filter("handle IS NOT NULL").distinct(),
        "handle",
        "min",
        "node",
        "other",
        "node",
    )
    singletons_df = customers_df.selectExpr(
        "c_customer_sk AS node", "c_customer_sk AS root"
    )
    clusters_df = summarise(
        union_all([singletons_df, connected_components(edges_df)]),
        ["node AS customer_sk"],
        cluster_id="min(root)",
    )
    with_size_df = with_group_aggregate(
        clusters_df, "cluster_id", "sum", "1", "cluster_size", "customer_sk"
    )
    return with_size_df.selectExpr("customer_sk", "cluster_id", "cluster_size")
