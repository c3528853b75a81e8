"""Date-partitioned Parquet tables with atomic, crash-safe updates."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth.dates import DateRange, month_start
from playerworth.functions.calendar import in_dates
from playerworth.operators.merging import upsert_by_key, overwrite_older
from playerworth.schemas import SchemaError, require_columns
from playerworth.session import create_local_df, materialize
from playerworth.sources.files import CommitLog, HadoopFileSystem

MAX_APPENDED_FOLDERS = 24

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "period"
_UNDATED = "undated"
_PENDING = "pending"

Days = DateRange | Collection[date]
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
CombineFn = Callable[[DataFrame], DataFrame]
Progress = Mapping[str, Any]


class PartitionPeriod(Enum):
    """Date partition granularity. Each partition is named after its start date."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def partition(self, day: date) -> str:
        """Return the name of the partition containing `day`."""
        if self is PartitionPeriod.MONTH:
            return str(month_start(day))
        return str(
            day - timedelta(day.weekday()) if self is PartitionPeriod.WEEK else day
        )

    def partition_column(self, day: str) -> Column:
        """Return an expression that derives the partition name from the date column `day`."""
        period_start = (
            F.col(day) if self is PartitionPeriod.DAY else F.trunc(day, self.value)
        )
        return F.coalesce(period_start.cast("string"), F.lit(_UNDATED)).alias(
            _PARTITION_COLUMN
        )


@dataclass(frozen=True)
class TableLayout:
    """Schema, keys and partitioning of a stored table.

    Attributes:
        schema: Table schema.
        keys: Primary key columns. Empty for append-only tables.
        date_column: Date column used for partitioning.
        period: Partition granularity.
        dates_can_change: Whether an update can change a key's date. If so, locating the existing row
            requires a scan of the table's key and date columns.
        optional: Columns that are filled with nulls when a writer omits them.
        fold: Function that merges appended rows into one row per key. Must be associative and commutative.
    """

    schema: StructType
    keys: tuple[str, ...]
    date_column: str
    period: PartitionPeriod
    dates_can_change: bool = False
    optional: tuple[str, ...] = ()
    fold: CombineFn | None = None


class StoredTable:
    """A table updated atomically through commits that list each partition's active directories.

    An upsert rewrites the affected partitions to a new directory, while an append only adds a directory. The
    writer's `progress` is stored in the same commit, keeping a job's data and input offset consistent. Only one
    writer is supported at a time: a concurrent writer fails on commit rather than overwriting the other's rows.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._files = HadoopFileSystem(spark, path)
        self._log = CommitLog(spark, f"{path}/{_COMMITS_DIR}")
        self._version = 0
        self._folders: dict[str, list[str]] = {}
        self._progress: dict[str, Any] = {}
        self._load(max(self._log.numbers(), default=0))
        if self._version == 0 and set(self._files.names(path)) - {"data"}:
            raise FileExistsError(
                f"{path} holds other files than a stored table; import them into a new one"
            )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a stored table. False for plain Parquet or a missing path."""
        fs = HadoopFileSystem(spark, path)
        return not fs.is_file(path) and fs.exists(f"{path}/{_COMMITS_DIR}")

    @property
    def progress(self) -> Progress:
        """Writer progress metadata as of the latest commit."""
        self._catch_up()
        return self._progress

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        self._catch_up()
        return set(self._folders)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered to `days` with partition pruning."""
        if days is None:
            return self.read_partitions(self.partitions())
        return self.read_partitions(self._covering(days)).filter(
            in_dates(self.layout.date_column, days)
        )

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the latest snapshot of the given partitions."""
        self._catch_up()
        partitions = set(partitions)
        if _PENDING not in self._folders:
            return self._scan(partitions)
        df = upsert_by_key(
            self._scan(partitions - {_PENDING}), self._pending_keys(), self.layout.keys
        )
        return (
            df
            if _PENDING in partitions
            else df.filter(self._partition_column().isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition names for the rows in `df`. Collects at most one name per calendar period."""
        return {
            name for (name,) in df.select(self._partition_column()).distinct().collect()
        }

    def create(self, df: DataFrame) -> StoredTable:
        """Populate a new table from `df`, which must have unique keys."""
        if self.partitions():
            raise FileExistsError(f"{self.path} already holds a table")
        self._commit(self._conform(df), replaced=())
        return self

    def replace(
        self, df: DataFrame, days: Days, progress: Progress | None = None
    ) -> None:
        """Overwrite `days` with `df`, clearing any that have no new rows. Dates outside `days` are unchanged."""
        self._settle_pending()
        date_filter = in_dates(self.layout.date_column, days)
        affected_partitions = self._covering(days)
        df = self._conform(df).filter(date_filter)
        if self.layout.period is not PartitionPeriod.DAY:
            df = df.unionByName(self._scan(affected_partitions).filter(~date_filter))
        self._commit(df, self._folders_of(affected_partitions), progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append `df`, which must have unique keys. The cost scales with the input rather than the table.

        Rows with the same key are merged on read. A partition's small directories are compacted once it reaches
        `MAX_APPENDED_FOLDERS`. If keys can move between partitions, rows are instead staged in a pending
        partition and merged into their target partitions at the same threshold.
        """
        self._catch_up()
        df = self._conform(df)
        if self.layout.dates_can_change:
            if len(self._folders.get(_PENDING, ())) >= MAX_APPENDED_FOLDERS:
                self._settle_pending()
            self._commit(
                df.withColumn(_PARTITION_COLUMN, F.lit(_PENDING)), (), progress
            )
        elif to_compact := {
            folder
            for folders in self._folders.values()
            for folder in self._small_pieces(folders)
        }:
            self._commit(
                self._fold(df.unionByName(self._open(to_compact))), to_compact, progress
            )
        else:
            self._commit(df, (), progress)

    def upsert(
        self,
        updates_df: DataFrame,
        merge: MergeFn | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Insert new keys and overwrite existing ones. `updates_df` must have unique keys.

        Pass `merge` to customize conflict resolution. It receives the existing rows of the affected
        partitions and the updates, and returns the new contents of those partitions.
        """
        if not self.partitions():
            self._commit(self._conform(updates_df), (), progress)
            return

        self._settle_pending()
        updates_df = self._conform(materialize(updates_df))
        if affected_partitions := self._touched_by(updates_df):
            target_df = self._scan(affected_partitions)
            merged_df = (
                merge(target_df, updates_df)
                if merge
                else upsert_by_key(target_df, updates_df, self.layout.keys)
            )
            self._commit(
                self._conform(merged_df),
                self._folders_of(affected_partitions),
                progress,
            )
        elif progress:
            self._record(self._folders, progress)

    def newest_wins(self, *order: str) -> MergeFn:
        """Return a merge function for `upsert` that replaces a row only if the update is newer by `order`."""
        return partial(overwrite_older, keys=self.layout.keys, order=order)

    def note(self, progress: Progress) -> None:
        """Commit progress metadata without changing any data."""
        self._catch_up()
        self._record(self._folders, progress)

    def _touched_by(self, updates_df: DataFrame) -> set[str]:
        affected_partitions = self.partitions_of(updates_df)
        other_partitions = self._folders.keys() - affected_partitions
        if self.layout.dates_can_change and affected_partitions and other_partitions:
            moved_df = self._scan(other_partitions).join(
                updates_df, list(self.layout.keys), "left_semi"
            )
            affected_partitions |= self.partitions_of(moved_df)
        return affected_partitions

    def _covering(self, days: Days) -> set[str]:
        return {self.layout.period.partition(day) for day in days}

    def _partition_column(self) -> Column:
        return self.layout.period.partition_column(self.layout.date_column)

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = self.layout.schema
        for name in set(self.layout.optional) - set(df.columns):
            df = df.withColumn(name, F.lit(None).cast(schema[name].dataType))
        require_columns(df.schema, schema, f"rows for {self.path}")
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def _small_pieces(self, folders: list[str]) -> list[str]:
        """Select directories for compaction, skipping leading ones larger than all later ones combined."""
        if len(folders) < MAX_APPENDED_FOLDERS:
            return []
        sizes = [self._files.size(f"{self.path}/{folder}") for folder in folders]
        return folders[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            ) :
        ]

    def _pending_keys(self) -> DataFrame:
        """Return the merged row for each key in the pending partition."""
        pending_df = self._open(self._folders[_PENDING])
        target_df = self._scan(self._folders.keys() - {_PENDING}).join(
            pending_df, list(self.layout.keys), "left_semi"
        )
        return self._fold(pending_df.unionByName(target_df))

    def _settle_pending(self) -> None:
        if _PENDING in self.partitions():
            updates_df = materialize(self._pending_keys())
            affected_partitions = self._touched_by(updates_df)
            merged_df = upsert_by_key(
                self._scan(affected_partitions), updates_df, self.layout.keys
            )
            self._commit(
                self._conform(merged_df),
                self._folders_of({*affected_partitions, _PENDING}),
            )

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        to_merge = {
            name
            for name in partitions
            if self.layout.fold and len(self._folders.get(name, ())) > 1
        }
        base_df = self._open(self._folders_of(set(partitions) - to_merge))
        return (
            base_df.unionByName(self._fold(self._open(self._folders_of(to_merge))))
            if to_merge
            else base_df
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._conform(self.layout.fold(df)) if self.layout.fold else df

    def _folders_of(self, partitions: Iterable[str]) -> set[str]:
        return {folder for name in partitions for folder in self._folders.get(name, ())}

    def _open(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.layout.schema)
        return self.spark.read.schema(self.layout.schema).parquet(
            *(f"{self.path}/{name}" for name in sorted(folders))
        )

    def _commit(
        self, df: DataFrame, replaced: Collection[str], progress: Progress | None = None
    ) -> None:
        write_dir = f"data/{uuid.uuid4().hex}"
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        out_df = (
            df
            if _PARTITION_COLUMN in df.columns
            else df.select("*", self._partition_column())
        )
        out_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{write_dir}")
        retained = {
            name: [path for path in paths if path not in replaced]
            for name, paths in self._folders.items()
        }
        folders = {name: paths for name, paths in retained.items() if paths}
        for folder in self._files.names(f"{self.path}/{write_dir}"):
            folders.setdefault(folder.removeprefix(f"{_PARTITION_COLUMN}="), []).append(
                f"{write_dir}/{folder}"
            )
        self._record(folders, progress)

    def _record(self, folders: dict[str, list[str]], progress: Progress | None) -> None:
        progress = {**self._progress, **(progress or {})}
        layout = {
            "schema": self.layout.schema.json(),
            "period": self.layout.period.value,
        }
        self._log.add(
            self._version + 1,
            {"progress": progress, "folders": dict(sorted(folders.items())), **layout},
        )
        self._version, self._folders, self._progress = (
            self._version + 1,
            folders,
            progress,
        )

    def _catch_up(self) -> None:
        latest_version = self._version
        while self._log.has(latest_version + 1):
            latest_version += 1
        self._load(latest_version)

    def _load(self, version: int) -> None:
        if version != self._version:
            commit = self._log.read(version)
            require_columns(
                StructType.fromJson(json.loads(commit["schema"])),
                self.layout.schema,
                self.path,
            )
            if (
                commit.get("period", self.layout.period.value)
                != self.layout.period.value
            ):
                raise SchemaError(
                    f"{self.path} is partitioned by {commit['period']}, not {self.layout.period.value}"
                )
            self._version, self._folders, self._progress = (
                version,
                commit["folders"],
                commit["progress"],
            )


def list_superseded_dirs(spark: SparkSession, path: str) -> list[str]:
    """List directories not referenced by the latest commit. They are safe to delete while no job uses the table."""
    fs = HadoopFileSystem(spark, path)
    log = CommitLog(spark, f"{path}/{_COMMITS_DIR}")
    versions = log.numbers()
    if not versions:
        raise FileNotFoundError(f"{path} holds no stored table")
    all_dirs = {
        f"data/{write_id}/{partition}"
        for write_id in fs.names(f"{path}/data")
        for partition in fs.names(f"{path}/data/{write_id}")
    }
    return sorted(
        f"{path}/{folder}"
        for folder in all_dirs.difference(*log.read(versions[-1])["folders"].values())
    )
