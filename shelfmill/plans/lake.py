"""Shared access to raw and Silver tables for jobs that read more than one table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfmill.operators.cleanse import Cleanser, cast_keys
from shelfmill.operators.joins import get_broadcast_limit, estimate_hash_table_bytes
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.raw import RawSources
from shelfmill.sources.silver_store import SilverStore

# Total memory budget for broadcasts across all concurrently running extracts.
BROADCAST_BUDGET_SETTING = "spark.shelfmill.broadcastBudgetBytes"
DEFAULT_BROADCAST_BUDGET_BYTES = 1024 * 1024 * 1024
# Raw sources have no size statistics, so scale their file size to allow for in-memory expansion.
_RAW_EXPANSION_FACTOR = 16


class Lake:
    """Provides access to one retailer's raw and Silver tables.

    If ``silver_dir`` is set, Silver tables are read from that directory. Otherwise they are lazy
    views that apply the same rules to the raw sources without writing anything. The broadcast
    budget is divided equally among the ``concurrent_jobs`` jobs that share the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        silver_dir: str | None = None,
        concurrent_jobs: int = 1,
    ) -> None:
        if source_dir is None and silver_dir is None:
            raise ValueError("name a source folder, a Silver folder or both")
        self.spark = spark
        self._sources = RawSources(spark, source_dir) if source_dir else None
        self._store = SilverStore(spark, silver_dir) if silver_dir else None
        self._broadcast_bytes = get_broadcast_limit(spark)
        budget = int(
            spark.conf.get(
                BROADCAST_BUDGET_SETTING, str(DEFAULT_BROADCAST_BUDGET_BYTES)
            )
        )
        self._job_budget = budget / max(concurrent_jobs, 1)

    @property
    def sources(self) -> RawSources:
        if self._sources is None:
            raise ValueError("this job reads raw rows and needs the source folder")
        return self._sources

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read a raw source table."""
        return self.sources.read(spec.source)

    def cleanser(self, spec: TableSpec) -> Cleanser:
        """Create a raw table cleanser for ``spec``, regardless of the stored layer's rules."""
        return Cleanser(self.raw(spec), spec)

    def silver(self, spec: TableSpec, key_type: str = "bigint") -> DataFrame:
        """Read a Silver table. Keys default to bigint, which halves their shuffle size."""
        if self._store:
            return cast_keys(self._store.read(spec), spec, key_type)
        return self.cleanser(spec).standardised(key_type=key_type)

    def silver_count(self, spec: TableSpec) -> int:
        return (
            self._store.row_count(spec.name)
            if self._store
            else self.silver(spec).count()
        )

    def delivered_keys(self, dimension: TableSpec) -> DataFrame:
        """Return a dimension's raw ``key`` values, including duplicates.

        A key that is present in Silver has at least one row where ``kept`` is true.
        """
        key_expr = f"{dimension.key[0]} AS key"
        cleanser = self.cleanser(dimension)
        in_silver_expr = "false" if self._store else f"({cleanser.is_valid}) IS TRUE"
        keys_df = cleanser.typed(
            f"{in_silver_expr} AS kept", key_type="bigint"
        ).selectExpr(key_expr, "kept")
        return (
            keys_df.union(self.silver(dimension).selectExpr(key_expr, "true"))
            if self._store
            else keys_df
        )

    def memory_size(
        self, spec: TableSpec, columns: Sequence[str] = (), raw: bool = False
    ) -> float:
        """Estimate the maximum bytes in memory of a Silver or raw table's columns (default all)."""
        if raw or not self._store:
            return self.sources.size(spec.source) * _RAW_EXPANSION_FACTOR
        return self._store.memory_size(spec.name, columns or spec.columns)

    def is_small(
        self, spec: TableSpec, columns: Sequence[str] = (), raw: bool = False
    ) -> bool:
        """Return whether the table's ``memory_size`` is within the broadcast limit."""
        return self.memory_size(spec, columns, raw) <= self._broadcast_bytes

    @property
    def largest_broadcast(self) -> float:
        """The maximum size of a single broadcast in a job, in bytes."""
        return min(self._broadcast_bytes, self._job_budget)

    def has_few_rows(self, spec: TableSpec) -> bool:
        """Return whether one numeric column of a Silver table is small enough to broadcast."""
        return (
            estimate_hash_table_bytes(self.silver_count(spec), 1, 0)
            <= self.largest_broadcast
        )

    def choose_broadcasts(self, sizes: Sequence[float]) -> list[bool]:
        """Select lookups to broadcast, smallest first, within the size limit and job budget."""
        should_broadcast = [False] * len(sizes)
        cumulative_bytes = 0
        for index in sorted(range(len(sizes)), key=sizes.__getitem__):
            cumulative_bytes += sizes[index]
            should_broadcast[index] = (
                sizes[index] <= self._broadcast_bytes
                and cumulative_bytes <= self._job_budget
            )
        return should_broadcast

    def spare_broadcast(self, sizes: Sequence[float]) -> float:
        """Return the bytes available for one more broadcast after the job's selected lookups."""
        used_bytes = sum(compress(sizes, self.choose_broadcasts(sizes)))
        return min(self._broadcast_bytes, self._job_budget - used_bytes)

    def jobs_within_budget(self, sizes: Sequence[float]) -> int:
        """Count the jobs with these lookups that fit this job's budget with the same broadcasts."""
        required_bytes = sum(compress(sizes, self.choose_broadcasts(sizes)))
        return int(self._job_budget // max(required_bytes, 1))

    def for_lookup(
        self, df: DataFrame, source_spec: TableSpec, raw: bool = False
    ) -> DataFrame:
        """Add a broadcast hint to ``df`` if the table it was derived from is small enough.

        Otherwise a shuffle join is used, and adaptive query execution (AQE) handles any skew.
        """
        return broadcast(df) if self.is_small(source_spec, raw=raw) else df
