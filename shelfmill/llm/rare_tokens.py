"""Prefix filtering: group sets by their rarest tokens so that every similar pair shares a group.

Each set's tokens are ranked by descending frequency. If two sets share ``n`` tokens, the rarest of
them has rank ``n`` or greater in both. A set therefore only needs to be grouped under tokens whose
rank reaches the overlap required by the threshold. Boilerplate tokens rank first and form no
groups, unless the boilerplate alone is enough to make sets similar.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    row_number,
    size,
    xxhash64,
)

from shelfmill.llm.lookups import join_groups
from shelfmill.operators.frames import summarise
from shelfmill.sources.scratch import materialised


def groups_by_rare_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``group`` rows where sets with Jaccard similarity >= threshold share a group.

    ``sets`` must have an ``id`` and an array of distinct ``tokens``. Duplicate rows are ignored,
    and an id with multiple sets is assigned to the groups of each.
    """
    sets = materialised(
        sets.distinct().withColumns(
            {"variant": xxhash64("tokens"), "size": size("tokens")}
        )
    )
    tokens = sets.select("id", "variant", "size", explode("tokens").alias("group"))
    token_stats = summarise(tokens, ["group"], members="count(*)", smallest="min(size)")
    shared_tokens = join_groups(
        tokens, materialised(token_stats.filter("members > 1")), ["group"], ["id"]
    )

    frequency_window = Window.partitionBy("id", "variant").orderBy(
        desc("members"), "group"
    )
    ranked = shared_tokens.withColumn(
        "place", row_number().over(frequency_window).cast("long")
    )
    max_overlap = col("place")
    min_union = greatest("size", col("size") + col("smallest") - max_overlap)
    meets_threshold = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return materialised(ranked.filter(meets_threshold).select("id", "group"))
