"""Parquet tables written in numbered, idempotent runs, so that an interrupted job can be restarted safely.

Each run writes to a hidden staging directory and commits by renaming it to ``run_no=<n>``. An existing directory is
therefore complete, and a retried run skips the write. Nothing is overwritten. Like Spark's streaming checkpoints,
this requires a single writer per table and a file system with atomic renames; known non-atomic ones are rejected.

Every 40 runs are also merged into a ``span=<first>_<last>`` directory, every 40 spans into a larger one, and so on.
Both the directories scanned per read and the copies of each row thus grow logarithmically with the number of runs.

A large run of a keyed table also records the existing keys that it replaces. Readers join the table against those,
which are usually few enough to broadcast, instead of shuffling it to join against all the keys of the run.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.folders import Folder

RUN = "run_no"
MONTH = "year_month"
NO_RUN = -1
RUNS_PER_FOLD = 40

_SNAPSHOT = "snapshot"
_SPAN = "span"
# The leading underscore makes Spark skip this directory when reading the run's data.
_REPLACED_KEYS_PATH = "_replaced/keys"
# All keys of a smaller run can be broadcast, so there is no need to look up which of them already exist.
_LARGE_RUN_BYTES = 256 << 10
# A full rewrite is worth its cost once the delta runs reach this fraction of the base's size in bytes.
_GROWTH_PER_SNAPSHOT = 0.25
# URI schemes of object stores that implement a directory rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = ("s3", "s3a", "s3n", "gs", "oss", "wasb", "wasbs", "swift")

# Snapshots written by this process and not yet deleted, by table path. Only tracked for tables without history.
_own_snapshots: dict[str, list[Folder]] = defaultdict(list)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunTable:
    """A Parquet table versioned by run. With a ``key``, writes are upserts that replace all earlier rows per key.

    The cost of an update therefore scales with the changed rows, not the table size. Each file is sorted by the
    ``sorted_by`` columns, so that a filter on them skips most row groups and pages. If ``month_of`` names a date
    column, each run is partitioned by month, for example ``year_month=202403``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    keeps_history: bool = True
    month_of: str | None = None

    def write(self, run: int, df: DataFrame) -> None:
        """Write the rows of a run, unless the run is already committed."""
        self._commit(RUN, run, df)
        self._gather_spans()

    def replace(self, run: int, df: DataFrame) -> None:
        """Write ``df`` as the full snapshot of the table as of ``run``, unless that snapshot already exists.

        For a table without history, only the last two snapshots written by this process are retained.
        """
        if self._commit(_SNAPSHOT, run, df) and not self.keeps_history:
            snapshots = _own_snapshots[self.path]
            snapshots.append(Folder(self.spark, self.snapshot_dir(run)))
            if len(snapshots) > 2:
                oldest = snapshots.pop(0)
                oldest.file_system.delete(oldest.path, True)

    def compact(self, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact all runs into one snapshot, retaining the rows returned by ``keep``.

        This is safe to run concurrently with the table's writer, whose new runs are ordered after the snapshot.
        """
        *_, delta_runs = self._layers()
        if delta_runs:
            self._store(_SNAPSHOT, delta_runs[-1], keep(self.read(delta_runs[-1])))

    def compact_if_due(
        self, keep: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Every 40 runs, :meth:`compact` if the table has grown by 25%, so small deltas never rewrite a large table."""
        kind, base_runs, delta_runs = self._layers()
        if delta_runs and len(self.runs_since_snapshot()) % RUNS_PER_FOLD == 0:
            delta_bytes = sum(
                self._size(*part) for part in self._cover(delta_runs).items()
            )
            if delta_bytes >= _GROWTH_PER_SNAPSHOT * self._size(kind, base_runs):
                self.compact(keep)

    def runs(self) -> list[int]:
        """Return the runs committed by :meth:`write`, in ascending order."""
        return self._folders()[RUN]

    def runs_since_snapshot(self) -> list[int]:
        """Return the runs committed after the latest snapshot."""
        runs_by_kind = self._folders()
        return [
            run
            for run in runs_by_kind[RUN]
            if run > max(runs_by_kind[_SNAPSHOT], default=NO_RUN)
        ]

    def snapshot_dir(self, run: int) -> str:
        """Return the path of the plain Parquet directory that :meth:`replace` wrote for a run."""
        return f"{self.path}/{_SNAPSHOT}={run}"

    def last_run(self, through: int | None = None) -> int:
        """Return the latest committed run, or ``NO_RUN``. Jobs use it as the high-water mark of consumed input."""
        return max(
            (run for runs in self._folders(through).values() for run in runs),
            default=NO_RUN,
        )

    def holds(self, run: int) -> bool:
        """Return whether a run is already committed, so that callers can skip recomputing it."""
        return run in self._folders()[RUN]

    def next_run(self) -> int:
        """Return the next run number, starting at 1. It does not advance until that run is committed."""
        return max(self.last_run(), 0) + 1

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its state as of run ``through``."""
        return self.read_with_month(through).drop(MONTH)

    def read_with_month(self, through: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include ``year_month`` for a month-partitioned table to allow partition pruning."""
        kind, base_runs, delta_runs = self._layers(through)
        if kind == RUN and not self.key:
            return self._scan_runs(base_runs + delta_runs).drop(RUN)
        base_df = self._scan(kind, base_runs)
        if not delta_runs:
            return base_df.drop(RUN)
        delta_df = self._scan_runs(delta_runs)
        df = base_df.unionByName(delta_df)
        if self.key:
            # Aggregate only the keys of the delta runs; the base is only on the probe side of the join.
            latest_runs_df = (
                self._replacing_keys(delta_runs)
                .groupBy(*self.key)
                .agg(F.max(RUN).alias("newest_run"))
            )
            df = skew_join(df, latest_runs_df, self.key, "left").filter(
                f"newest_run IS NULL OR newest_run = {RUN}"
            )
        return df.select(*base_df.drop(RUN).columns)

    def as_sql(self) -> str:
        """Return a session-independent SQL query for the table's current state, for defining a catalog view."""
        root = Folder(self.spark, self.path).uri
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        month_glob, suffix_regex = (
            (f"/{MONTH}=*", "/[^/]+/[^/]+") if self.month_of else ("", "/[^/]+")
        )
        run_expr = (
            f"bigint(regexp_extract(_metadata.file_path, '=([0-9]+){suffix_regex}$'))"
        )

        def build_select(kind: str, labels: Sequence[int | str]) -> str:
            parts = [f"{kind}={label}" for label in labels]
            # An empty run of a month-partitioned table has no partitions, and therefore no data files.
            parts = [
                part
                for part in parts
                if not month_glob or MONTH in "".join(self._folder(part).entries())
            ]
            source = f"parquet.`{root}/{{{','.join(parts)}}}{month_glob}`"
            return (
                f"SELECT {columns}, {RUN if kind == _SPAN else run_expr} AS run FROM {source}"
                if parts
                else ""
            )

        kind, base_runs, delta_runs = self._layers()
        delta_sql = " UNION ALL ".join(
            filter(
                None, (build_select(*part) for part in self._cover(delta_runs).items())
            )
        )
        union_sql = " UNION ALL ".join(
            filter(None, (build_select(kind, base_runs), delta_sql))
        )
        if not union_sql:
            return f"SELECT inline(cast(array() AS array<struct<{self.schema}>>))"
        if not self.key or not delta_sql:
            return f"SELECT {columns} FROM ({union_sql})"
        key = ", ".join(self.key)
        join_sql = f"({union_sql}) LEFT JOIN (SELECT {key}, max(run) AS newest FROM ({delta_sql}) GROUP BY {key}) USING ({key})"
        return f"SELECT {columns} FROM {join_sql} WHERE newest IS NULL OR newest = run"

    def written(self, after: int = NO_RUN, through: int | None = None) -> DataFrame:
        """Return the rows written by the runs in ``(after, through]``, each with its ``run_no``."""
        return self._scan_runs(
            [run for run in self._folders(through)[RUN] if run > after]
        ).drop(MONTH)

    def was_replaced(self, after: int) -> bool:
        """Return whether a later run replaced the whole table, in which case :meth:`written` misses some changes."""
        runs_by_kind = self._folders()
        return any(
            run > after and run not in runs_by_kind[RUN]
            for run in runs_by_kind[_SNAPSHOT]
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and future runs."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/{RUN}=*")

    def _folders(self, through: int | None = None) -> dict[str, list[int]]:
        runs_by_kind: dict[str, list[int]] = {RUN: [], _SNAPSHOT: []}
        for name in Folder(self.spark, self.path).entries():
            kind, _, number = name.partition("=")
            if kind in runs_by_kind and (through is None or int(number) <= through):
                runs_by_kind[kind].append(int(number))
        return {kind: sorted(runs) for kind, runs in runs_by_kind.items()}

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _size(self, kind: str, labels: Sequence[int | str]) -> int:
        return sum(self._folder(f"{kind}={label}").size() for label in labels)

    def _layers(self, through: int | None = None) -> tuple[str, list[int], list[int]]:
        """Return ``(kind, base_runs, delta_runs)``. The base, if any, is the latest snapshot or else the first run."""
        runs_by_kind = self._folders(through)
        kind, base_runs = (
            (_SNAPSHOT, runs_by_kind[_SNAPSHOT][-1:])
            if runs_by_kind[_SNAPSHOT]
            else (RUN, runs_by_kind[RUN][:1])
        )
        return kind, base_runs, [run for run in runs_by_kind[RUN] if run > base_runs[0]]

    def _gather_spans(self) -> None:
        """Write the latest complete span of each size, unless it already exists."""
        *_, runs = self._layers()
        span_size = RUNS_PER_FOLD
        while span_size <= len(runs):
            span_runs = runs[: len(runs) - len(runs) % span_size][-span_size:]
            label = f"{span_runs[0]}_{span_runs[-1]}"
            if not self._folder(f"{_SPAN}={label}").exists():
                self._store(_SPAN, label, self._scan_runs(span_runs))
            span_size *= RUNS_PER_FOLD

    def _cover(self, runs: list[int]) -> dict[str, list[int | str]]:
        """Return the labels, by kind, of the fewest runs and spans that exactly cover the consecutive ``runs``."""
        names = (
            Folder(self.spark, self.path).entries()
            if len(runs) >= RUNS_PER_FOLD
            else []
        )
        spans = (
            map(int, name.partition("=")[2].split("_"))
            for name in names
            if name.startswith(f"{_SPAN}=")
        )
        max_end_by_start = dict(
            sorted((start, end) for start, end in spans if end <= runs[-1])
        )
        labels_by_kind = {RUN: [], _SPAN: []}
        last_covered_run = NO_RUN
        for run in runs:
            if run > last_covered_run and run in max_end_by_start:
                last_covered_run = max_end_by_start[run]
                labels_by_kind[_SPAN].append(f"{run}_{last_covered_run}")
            elif run > last_covered_run:
                labels_by_kind[RUN].append(run)
        return labels_by_kind

    def _replacing_keys(self, runs: list[int]) -> DataFrame:
        """Return each run's replaced keys with its ``run_no``, or all of its keys if it has no replaced-keys list."""
        labels_by_kind = self._cover(runs)
        runs_with_key_list = [
            run
            for run in labels_by_kind[RUN]
            if self._folder(f"{RUN}={run}/{_REPLACED_KEYS_PATH}").exists()
        ]
        labels_by_kind[RUN] = [
            run for run in labels_by_kind[RUN] if run not in runs_with_key_list
        ]
        key_dfs = [
            self._scan(kind, labels).select(*self.key, RUN)
            for kind, labels in labels_by_kind.items()
            if labels
        ]
        for run in runs_with_key_list:
            key_dfs.append(
                self._keys_in(
                    f"{self.path}/{RUN}={run}/{_REPLACED_KEYS_PATH}"
                ).withColumn(RUN, F.lit(run))
            )
        return union_all(key_dfs)

    def _list_replaced_keys(self, staging_path: str) -> None:
        kind, base_runs, delta_runs = self._layers()
        if base_runs and Folder(self.spark, staging_path).size() > _LARGE_RUN_BYTES:
            existing_keys_df = (
                self._scan(kind, base_runs)
                .unionByName(self._scan_runs(delta_runs))
                .select(*self.key)
            )
            replaced_keys_df = skew_join(
                existing_keys_df,
                self._keys_in(staging_path).distinct(),
                self.key,
                "left_semi",
            )
            replaced_keys_df.distinct().write.parquet(
                f"{staging_path}/{_REPLACED_KEYS_PATH}"
            )

    def _keys_in(self, path: str) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return (
            self.spark.read.schema(StructType([fields[name] for name in self.key]))
            .parquet(path)
            .select(*self.key)
        )

    def _scan_runs(self, runs: list[int]) -> DataFrame:
        labels_by_kind = self._cover(runs)
        runs_df = self._scan(RUN, labels_by_kind[RUN])
        return (
            runs_df.unionByName(self._scan(_SPAN, labels_by_kind[_SPAN]))
            if labels_by_kind[_SPAN]
            else runs_df
        )

    def _scan(self, kind: str, labels: Sequence[int | str]) -> DataFrame:
        metadata_ddl = (
            f"{RUN} bigint, {_SPAN} string" if kind == _SPAN else f"{kind} bigint"
        )
        schema = f"{self.schema}, {metadata_ddl}" + (
            f", {MONTH} int" if self.month_of else ""
        )
        if not labels:
            # LIMIT 0 tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{kind}={label}" for label in labels))
        return df.drop(_SPAN) if kind == _SPAN else df.withColumnRenamed(kind, RUN)

    def _commit(self, kind: str, run: int, df: DataFrame) -> bool:
        if self.path.partition("://")[0] in _NON_ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{self.path} cannot rename a folder atomically, so a stop could leave half a run"
            )
        runs_by_kind = self._folders()
        if run in runs_by_kind[kind]:
            return False
        if any(
            committed_run > run
            for runs in runs_by_kind.values()
            for committed_run in runs
        ):
            raise ValueError(f"{self.path} already holds runs later than {run}")
        self._store(kind, run, df)
        return True

    def _store(self, kind: str, label: int | str, df: DataFrame) -> None:
        start_time = time.monotonic()
        staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
        target_path = f"{self.path}/{kind}={label}"
        df = df.to(
            StructType.fromDDL(
                f"{self.schema}, {RUN} bigint" if kind == _SPAN else self.schema
            )
        )
        partition_cols = [MONTH] if self.month_of else []
        if self.month_of:
            # Rebalancing produces a few large files per month and splits any month that is too large for one task.
            df = df.withColumn(
                MONTH, F.year(self.month_of) * 100 + F.month(self.month_of)
            ).hint("rebalance", MONTH)
        elif kind == _SPAN:
            df = df.hint("rebalance")
        df = (
            df.sortWithinPartitions(*partition_cols, *self.sorted_by)
            if self.sorted_by
            else df
        )
        df.write.partitionBy(*partition_cols).parquet(staging_path, compression="zstd")
        if self.key and kind == RUN:
            self._list_replaced_keys(staging_path)
        Folder(self.spark, staging_path).rename(Folder(self.spark, target_path))
        _log.info("stored %s in %.1f s", target_path, time.monotonic() - start_time)
