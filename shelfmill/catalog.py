"""Registry of standalone queries. Each takes a session and a source dir and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmill.layers import bronze, gold_queries, run, silver_queries
from shelfmill.loads import history
from shelfmill.models import forecast, recommendations, return_risk, segments
from shelfmill.plans.extracts import EXTRACTS
from shelfmill.plans.tables import TABLES
from shelfmill.quality import (
    amounts,
    deliveries,
    keys,
    reconciliation,
    rejects,
    repair,
    values,
)
from shelfmill.reports import baskets, customers, estimates, identity, returns, sales
from shelfmill.streaming import queries as streams

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


LAYER_QUERIES = _index_by_name(
    bronze.bronze_ingest,
    bronze.bronze_store_sales,
    bronze.bronze_item,
    *(getattr(silver_queries, f"silver_{name}") for name in TABLES),
    silver_queries.silver_item_current,
    silver_queries.silver_mean_fill,
    silver_queries.silver_compact_files,
    silver_queries.silver_layer_run,
    *(getattr(gold_queries, f"gold_{name}") for name in EXTRACTS),
    gold_queries.gold_web_catalog,
    gold_queries.gold_layer_run,
    run.full_run,
)

REPORTS = _index_by_name(
    values.bronze_column_profile,
    values.cast_loss_report,
    values.customer_birth_dates,
    rejects.silver_drop_reasons,
    rejects.silver_quarantine,
    repair.recovered_store_sales,
    amounts.amount_consistency_report,
    deliveries.load_lateness_report,
    deliveries.delivery_volume_anomalies,
    keys.orphan_key_report,
    keys.repeated_key_report,
    keys.item_version_at_sale,
    reconciliation.layer_reconciliation,
    reconciliation.return_audit,
    sales.channel_monthly_summary,
    sales.category_rollup,
    sales.top_items_per_store,
    sales.store_daily_trend,
    sales.shipping_delay_report,
    sales.extract_state_summary,
    returns.item_return_rates,
    returns.return_reason_report,
    customers.customer_value,
    customers.channel_overlap,
    customers.customer_purchase_sequence,
    customers.cohort_retention,
    customers.income_band_spend,
    identity.customer_latest_record,
    identity.customer_identity_clusters,
    history.customer_history,
    baskets.basket_pairs,
    baskets.frequent_itemsets,
    baskets.item_copurchase_rank,
    estimates.approx_distinct_customers,
    estimates.approx_order_value_quantiles,
    estimates.approx_heavy_keys,
    segments.customer_segments,
    return_risk.return_risk_model,
    recommendations.item_recommendations,
    forecast.category_demand_forecast,
)

STREAMS = _index_by_name(
    streams.stream_daily_store_totals,
    streams.stream_dedup_web_sales,
    streams.stream_sale_return_match,
    streams.stream_customer_upsert,
)

QUERIES = LAYER_QUERIES | REPORTS | STREAMS
