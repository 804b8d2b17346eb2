"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shelfmill.functions.reporting import total
from shelfmill.operators.frames import summarise
from shelfmill.plans.channels import read_dated_sales
from shelfmill.plans.lake import Lake
from shelfmill.sources.scratch import materialised


def with_segments(
    df: DataFrame, feature_columns: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a k-means ``segment``, numbered from 0 in ascending order of the first feature.

    The features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    log_features = [log1p(greatest(name, lit(0))) for name in feature_columns]
    stats = df.select(*(struct(avg(x), stddev_pop(x)) for x in log_features)).first()
    scaled = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not scaled:
        return df.withColumn("segment", lit(0))

    features_df = df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*df.columns, segment)


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each customer's active days, total spend, days since last purchase and segment.

    Segment 0 has the lowest spend. Sales lines without a known date are excluded.
    """
    customer_totals = materialised(
        summarise(
            read_dated_sales(Lake(spark, source_dir, silver_dir)),
            ["customer_sk"],
            active_days="count(DISTINCT sold_day)",
            net_paid=total("net_paid"),
            last_day="max(sold_day)",
        )
    )
    (latest_day,) = customer_totals.selectExpr("max(last_day)").first()
    profiles = customer_totals.withColumn(
        "idle_days", datediff(lit(latest_day), "last_day")
    )
    feature_columns = ("net_paid", "active_days", "idle_days")
    return with_segments(profiles.drop("last_day"), feature_columns, segments, seed)
