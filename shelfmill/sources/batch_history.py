"""A batch table with compaction, so streams can query a growing history in every micro-batch."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmill.functions.text import build_ddl
from shelfmill.operators.frames import create_literal_df
from shelfmill.sources.batch_table import BatchTable
from shelfmill.sources.files import HadoopPath


@dataclass(frozen=True)
class BatchHistory(BatchTable):
    """A partitioned table of batches, numbered consecutively from 0 and immutable once complete.

    Compaction is tiered: every ``fan_in`` batches are compacted into one run, every ``fan_in``
    runs into a larger one, and so on. The runs preceding a batch can therefore be derived from
    the base-``fan_in`` digits of its number, without a directory listing. With the default
    ``fan_in``, there are at most 42 runs before batch 250,000.
    """

    fan_in: int = 8

    def before(
        self, batch_no: int, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read all batches before ``batch_no``, optionally pruned to the given ``partitions``."""
        return self._read_runs(self._runs_before(batch_no), partitions)

    def everything(self) -> DataFrame:
        """Read all completed batches."""
        return self.before(max(self.batches(), default=-1) + 1)

    def superseded(self) -> list[str]:
        """List the folders already compacted into a larger run, for use by a retention job."""
        latest = max(self.batches(), default=0)
        runs = [*self._runs_before(latest), range(latest, latest + 1)]
        active_names = {
            self._stored(run) for run in (*runs, *self._runs_before(latest + 1))
        }
        all_paths = HadoopPath(self.spark, self.folder).find("batch{_no,es}=*")
        return [
            path for path in all_paths if path.rpartition("/")[2] not in active_names
        ]

    def _runs_before(self, stop: int) -> list[range]:
        runs, length = [], 1
        while stop:
            while stop % (length * self.fan_in):
                runs.append(range(stop - length, stop))
                stop -= length
            length *= self.fan_in
        return runs

    def _stored(self, run: range) -> str:
        """Return a run's folder name, compacting its sub-runs on first use."""
        if len(run) == 1:
            return f"batch_no={run.start}"
        name = f"batches={run[0]}-{run[-1]}"
        if not self._marker(f"{self.folder}/{name}").exists():
            length = len(run) // self.fan_in
            sub_runs = [range(start, start + length) for start in run[::length]]
            self._write_folder(f"{self.folder}/{name}", self._read_runs(sub_runs, None))
        return name

    def _read_runs(
        self, runs: list[range], partitions: Iterable[int] | None
    ) -> DataFrame:
        run_names = ",".join(map(self._stored, runs))
        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        pattern = f"{{{run_names}}}/{self.partition_by}={partition_glob}"
        if not (folders := runs and HadoopPath(self.spark, self.folder).find(pattern)):
            return create_literal_df(self.spark, [], build_ddl(self.columns))
        fields = {
            name: dtype
            for name, dtype in self.columns.items()
            if name != self.partition_by
        }
        df = self.spark.read.schema(build_ddl(fields)).parquet(
            *folders, recursiveFileLookup=True
        )
        value = "regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$')"
        cast_expr = (
            f"CAST({value} AS {self.columns[self.partition_by]}) AS {self.partition_by}"
        )
        return df.selectExpr(
            *(name if name in fields else cast_expr for name in self.columns)
        )
