"""A Parquet table with one row per key and atomic commits, so readers never see a partial write."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators.rows import keep_first
from furrow.sources.folders import Folder

# Deltas are compacted into the snapshot once they reach this fraction of its size.
_COMPACTION_RATIO = 0.25


@dataclass
class _Version:
    """A table version. ``base`` lists the snapshot and appends; later ``upserts`` override earlier ones."""

    schema: dict[str, Any]
    base: list[str]
    upserts: list[str]
    progress: dict[str, Any]
    partition_by: Sequence[str] = ()

    def folders(self) -> list[str]:
        return [*self.base, *self.upserts]


class StoredTable:
    """A merge-on-read table made of a snapshot and subsequent deltas, each in its own Parquet directory.

    The latest numbered commit file in ``commits`` lists the active directories and is written after them, so a job
    that fails mid-write leaves the previous version readable and can be rerun. Deltas are merged at read time, so
    write cost depends only on the changed rows. When there are more than ``max_changes`` delta directories, they are
    merged into one. Concurrent writers are not supported.

    If ``keep_versions`` is set, a writer deletes the directories it wrote once none of the latest ``keep_versions``
    versions references them. Readers must then finish within that many commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        keep_versions: int | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least the current version has to be kept.")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self.keep_versions = keep_versions
        self._commits = Folder(spark, f"{path}/commits")
        self._commits_seen = 0
        self._last_needed: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_count() > 0

    def progress(self) -> dict[str, Any]:
        """Return the job progress metadata recorded by the latest commit."""
        return self._current().progress if self.exists() else {}

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._read(self._current())

    def replace(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``. The snapshot and subsequent deltas are partitioned by ``partition_by``."""
        snapshot_dir = self._write(df, partition_by)
        self._commit(
            _Version(
                df.schema.jsonValue(),
                [snapshot_dir],
                [],
                dict(progress or {}),
                partition_by,
            )
        )

    def append(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Append rows whose keys are known to be new, avoiding a merge at read time."""
        self._change(df, progress, keys_are_new=True)

    def upsert(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""
        self._change(df, progress, keys_are_new=False)

    def compact(self) -> str:
        """Compact all deltas into one snapshot and return its path, which any Parquet reader can use."""
        version = self._current()
        if len(version.folders()) > 1:
            self.replace(self._read(version), version.progress, version.partition_by)
        return self._data_path(self._current().base[0])

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories without deleting them, since readers may still be using them."""
        active_dirs = self._current().folders()
        return [
            self._data_path(name)
            for name in Folder(self.spark, f"{self.path}/data").names()
            if name not in active_dirs
        ]

    def _change(
        self, df: DataFrame, progress: Mapping[str, Any] | None, keys_are_new: bool
    ) -> None:
        if not self.exists():
            self.replace(df, progress)
            return
        version = self._current()
        (version.base if keys_are_new else version.upserts).append(
            self._write(df, version.partition_by)
        )
        version.progress = dict(progress or {})
        self._commit(version)
        if len(version.folders()) - 1 > self.max_changes:
            self._merge_changes(version)

    def _merge_changes(self, version: _Version) -> None:
        snapshot_size, *delta_sizes = (
            Folder(self.spark, self._data_path(name)).size()
            for name in version.folders()
        )
        if sum(delta_sizes) >= _COMPACTION_RATIO * snapshot_size:
            self.compact()
            return
        snapshot_dir, oldest_delta, *newer_deltas = version.folders()
        merged_df = self._read(
            replace(version, base=[oldest_delta], upserts=newer_deltas)
        )
        self._commit(
            replace(
                version,
                base=[snapshot_dir],
                upserts=[self._write(merged_df, version.partition_by)],
            )
        )

    def _read(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)

        def read_dir(name: str) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .parquet(self._data_path(name))
                .select(schema.names)
            )

        base_df = reduce(DataFrame.union, map(read_dir, version.base))
        upsert_dfs = list(map(read_dir, version.upserts))
        if not upsert_dfs:
            return base_df
        latest_df = upsert_dfs[0]
        if len(upsert_dfs) > 1:
            ranked_dfs = (
                df.withColumn("_age", F.lit(-index))
                for index, df in enumerate(upsert_dfs)
            )
            latest_df = keep_first(
                reduce(DataFrame.union, ranked_dfs), self.keys, ["_age"]
            ).drop("_age")
        return (
            base_df.join(latest_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(base_df.columns)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        commit_number = self._commit_count()
        name = f"{commit_number:010d}-{uuid.uuid4().hex}"
        writer = (
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else df.write
        )
        writer.parquet(self._data_path(name))
        if self.keep_versions:
            self._last_needed[name] = commit_number
        return name

    def _commit(self, version: _Version) -> None:
        """Commit ``version`` under its newest directory's number, failing if another writer committed it first."""
        commit_number = int(max(version.folders()).partition("-")[0])
        self._commits.add_note(_commit_file_name(commit_number), asdict(version))
        for name, last_referenced in list(self._last_needed.items()):
            if name in version.folders():
                self._last_needed[name] = commit_number
            elif last_referenced <= commit_number - self.keep_versions:
                Folder(self.spark, self._data_path(name)).remove()
                del self._last_needed[name]

    def _commit_count(self) -> int:
        """Count commits by exponential search from the last one seen. Numbers have no gaps, so no listing is needed."""
        step = 1
        while step:
            if self._commits.exists(_commit_file_name(self._commits_seen + step - 1)):
                self._commits_seen += step
                step *= 2
            else:
                step //= 2
        return self._commits_seen

    def _current(self) -> _Version:
        if not (commit_count := self._commit_count()):
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return _Version(**self._commits.read_note(_commit_file_name(commit_count - 1)))

    def _data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
