"""Point-in-time lookups against versioned records."""

from pyspark.sql import DataFrame

from shelfmill.operators.frames import summarise
from shelfmill.sources.scratch import materialised

MAX_UNBUCKETED_VERSIONS = 32


def with_valid_version(
    events: DataFrame,
    versions: DataFrame,
    bucket_threshold: int = MAX_UNBUCKETED_VERSIONS,
) -> DataFrame:
    """Add to ``events`` (``entity``, ``day``) the ``version`` that was valid on that day, or null.

    ``versions`` has ``entity``, ``version``, ``valid_from`` and ``valid_to``; both bounds are
    inclusive and a null ``valid_to`` is open-ended. Overlaps are resolved by latest start date,
    then by highest version.

    Each event is joined to one short array of candidates, normally all versions of its entity.
    Entities with more than ``bucket_threshold`` versions are bucketed into one array per month.
    """
    intervals = versions.filter("entity IS NOT NULL").selectExpr(
        "entity",
        "struct(valid_from, version) AS precedence",
        "valid_from AS first_day",
        "coalesce(valid_to, DATE'9999-12-31') AS last_day",
    )
    version_counts = summarise(intervals, ["entity"], versions="count(*)")
    bucketed_entities = version_counts.filter(
        f"versions > {bucket_threshold}"
    ).selectExpr("entity", "true AS _crowded")
    keyed_events, join_keys = events, ["entity"]
    if not bucketed_entities.isEmpty():
        keyed_events, intervals = _bucket_by_month(
            events, intervals, materialised(bucketed_entities)
        )
        join_keys = ["entity", "_month"]

    candidates = summarise(
        intervals,
        join_keys,
        _candidates="collect_list(struct(precedence, first_day, last_day))",
    )
    valid_candidates = (
        "filter(_candidates, c -> day BETWEEN c.first_day AND c.last_day)"
    )
    # Materialising gives the candidates accurate size statistics and lets AQE split a hot key.
    return keyed_events.join(materialised(candidates), join_keys, "left").selectExpr(
        *events.columns, f"array_max({valid_candidates}).precedence.version AS version"
    )


def _bucket_by_month(
    events: DataFrame, intervals: DataFrame, bucketed_entities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_month`` join key to events and intervals, using a constant for unbucketed entities.

    A bucketed entity's intervals are clipped to the months in which it has events. Only the
    highest-precedence interval per date range is kept, so a month has at most 496 candidates.
    """
    sentinel_month = "DATE'1970-01-01'"
    keyed_events = materialised(
        events.join(bucketed_entities, "entity", "left").selectExpr(
            *events.columns,
            f"if(_crowded, trunc(day, 'MM'), {sentinel_month}) AS _month",
        )
    )
    event_months = materialised(
        keyed_events.select("entity", "_month")
        .distinct()
        .join(bucketed_entities, "entity")
    )
    overlapping = intervals.join(event_months, "entity").filter(
        "first_day <= last_day(_month) AND last_day >= _month"
    )
    clipped = summarise(
        overlapping,
        [
            "entity",
            "_month",
            "greatest(first_day, _month) AS first_day",
            "least(last_day, last_day(_month)) AS last_day",
        ],
        precedence="max(precedence)",
    )
    unbucketed = intervals.join(bucketed_entities, "entity", "left_anti").selectExpr(
        "*", f"{sentinel_month} AS _month"
    )
    return keyed_events, unbucketed.unionByName(clipped)
