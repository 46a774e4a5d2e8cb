"""Parquet tables with atomic multi-table commits.

A load updates several tables, but Spark commits one write at a time. Each batch therefore writes to its own
folders and then publishes a small commit record listing the folders that now make up each table:

    commits/00000002.json
    artists/batch=<id>/part-*.parquet
    sale_facts/batch=<id>/sale_day=2025-12-29/part-*.parquet

Readers use the latest commit record, so they never see a partially written batch. Files are never modified or
deleted, which is why email addresses are stored separately in the `address_book`. A store has one writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from waxtally.operators import union_all
from waxtally.scratch import observe_metrics
from waxtally.sources.accounts import (
    ACCOUNTS,
    ACCOUNT_VERSIONS,
    get_current_genre_links,
    get_current_subscribers,
)
from waxtally.sources.address_book import AddressBook
from waxtally.sources.files import Folder
from waxtally.sources.schemas import STAR_TABLES, SUBSCRIBER_GENRES, SUBSCRIBERS, Table
from waxtally.sources.tables import Tables, create_empty_df

# Parquet page row limit. In a sorted file, a single-key lookup can skip all but this many rows.
ROWS_PER_PAGE = 1000
# Hash shards per date partition for tables with `spread_by`. Spark coalesces small shards and splits skewed ones.
SHARDS_PER_DAY = 32
_VERSION_DIGITS = 8


@dataclass
class Commit:
    """The state of a store after one batch."""

    version: int = 0
    batch: str | None = None
    # Batch metrics, reported by `Store.ledger`.
    figures: dict[str, int] = field(default_factory=dict)
    # High-water marks that must be committed atomically with the data, such as the highest assigned id.
    marks: dict[str, int] = field(default_factory=dict)
    # For each table, the external folder it was cloned from and the folders added since.
    inherited: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)


class Snapshot(Tables):
    """The tables as of one commit. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str, state: Commit):
        super().__init__(spark, root)
        self.state = state
        self.address_book = AddressBook(spark, self.root)

    @property
    def marks(self) -> dict[str, int]:
        return self.state.marks

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        df = self.read_written(table)
        if table is SUBSCRIBERS and (
            self.holds(ACCOUNTS) or self.holds(ACCOUNT_VERSIONS)
        ):
            return get_current_subscribers(
                df,
                self.read(ACCOUNTS),
                self.read(ACCOUNT_VERSIONS),
                self.address_book.entries(),
            )
        if table is SUBSCRIBER_GENRES and self.holds(ACCOUNT_VERSIONS):
            return get_current_genre_links(df, self.read(ACCOUNT_VERSIONS))
        return df

    def read_written(self, table: Table) -> DataFrame:
        """Read a table's rows as stored. For the subscriber tables this is only the initial state; see `accounts`."""
        return self._read(table, self._folders(table), self._inherited(table))

    def holds(self, table: Table) -> bool:
        """Return whether this store has any non-inherited rows for the table."""
        return bool(self._folders(table))

    def read_added(self, table: Table) -> DataFrame:
        """Read the rows written to this store, excluding inherited rows."""
        return self._read(table, self._folders(table), [])

    def read_parts(self, table: Table, partition_dates: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing the others."""
        partition_names = {f"{table.day}={day}" for day in partition_dates}
        folders = [
            folder
            for folder in self._folders(table)
            if _partition_name(folder) in partition_names
        ]
        inherited_dfs = [
            df.where(col(table.day).isin(*partition_dates))
            for df in self._inherited(table)
        ]
        return self._read(table, folders, inherited_dfs)

    def _folders(self, table: Table) -> list[str]:
        return self.state.folders.get(table.name, [])

    def _inherited(self, table: Table) -> list[DataFrame]:
        folder = self.state.inherited.get(table.name)
        return [Tables(self.spark, folder).read(table)] if folder else []

    def _read(
        self, table: Table, folders: list[str], inherited_dfs: list[DataFrame]
    ) -> DataFrame:
        if not folders:
            return union_all(inherited_dfs or [create_empty_df(self.spark, table)])
        partition_ddl = f", {table.day} date" if table.day_from else ""
        added_df = (
            self.spark.read.schema(f"{table.ddl}{partition_ddl}, batch string")
            .option("basePath", self.path(table))
            .parquet(*(f"{self.path(table)}/{folder}" for folder in folders))
            .select(*table.columns, *([table.day] if table.day_from else []))
        )
        return union_all([*inherited_dfs, added_df])


class Store(Snapshot):
    """The latest snapshot of the tables under `root`.

    A new store can start as a shallow clone of the star schema tables in `copy_of`. The clone references the
    source files instead of copying them, so it costs nothing at any size, and it never writes to them.
    """

    def __init__(self, spark: SparkSession, root: str, copy_of: Tables | None = None):
        self._commits = Folder(spark, f"{root}/commits")
        # Versions are contiguous, so a binary search finds the latest without listing years of commits.
        versions = range(1, 10**_VERSION_DIGITS)
        if latest_version := bisect_left(
            versions,
            True,
            key=lambda version: not self._commits.holds(_commit_filename(version)),
        ):
            state = Commit(
                **json.loads(self._commits.read_text(_commit_filename(latest_version)))
            )
        elif isinstance(copy_of, Snapshot):
            raise ValueError(
                "A store can start only as a copy of plain Parquet tables, not of another store"
            )
        elif copy_of:
            state = Commit(
                inherited=dict.fromkeys(
                    (table.name for table in STAR_TABLES),
                    Folder(spark, copy_of.root).uri(),
                )
            )
        else:
            state = Commit()
        super().__init__(spark, root, state)

    def begin(self, name: str) -> "Batch":
        return Batch(self, name)

    def publish(self, state: Commit) -> None:
        self._commits.publish_text(
            _commit_filename(state.version), json.dumps(asdict(state))
        )
        self.state = state

    def ledger(self) -> DataFrame:
        """Return the commit history, one row per batch: `version`, `batch` and the `figures` map of metrics."""
        commits_table = Table(
            "commits", "version bigint, batch string, figures map<string,bigint>"
        )
        if not self.state.version:
            return create_empty_df(self.spark, commits_table)
        return self.spark.read.schema(commits_table.ddl).json(self.path(commits_table))


class Batch(Snapshot):
    """A transaction whose writes become visible atomically on `commit`. Until then only the batch can read them.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, name: str):
        super().__init__(store.spark, store.root, deepcopy(store.state))
        self._store = store
        self.state.version += 1
        self.state.batch = name

    def start_afresh(self) -> None:
        """Reset the state so that this commit excludes all earlier tables and high-water marks."""
        self.state = Commit(self.state.version, self.state.batch)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add a `version` column with this batch's commit version."""
        return df.withColumn("version", lit(self.state.version).cast("bigint"))

    def append(
        self, table: Table, df: DataFrame, **metric_exprs: Column
    ) -> dict[str, Any]:
        """Append `df` to a table. Return the row count as `rows`, plus the aggregates in `metric_exprs`."""
        folders, metrics = self._write(table, df, metric_exprs)
        if folders:
            self.state.folders[table.name] = self._folders(table) + folders
        return metrics

    def read_new(self, table: Table) -> DataFrame:
        """Read the rows that this batch has written to a table."""
        committed_folders = set(self._store.state.folders.get(table.name, []))
        return self._read(
            table,
            [
                folder
                for folder in self._folders(table)
                if folder not in committed_folders
            ],
            [],
        )

    def replace(
        self, table: Table, df: DataFrame, **metric_exprs: Column
    ) -> dict[str, Any]:
        """Overwrite a table with `df`. Return the same metrics as `append`."""
        self.state.folders[table.name], metrics = self._write(table, df, metric_exprs)
        self.state.inherited.pop(table.name, None)
        return metrics

    def clear(self, table: Table) -> None:
        """Truncate a table as of this commit, without deleting its files."""
        self.state.folders.pop(table.name, None)
        self.state.inherited.pop(table.name, None)

    def replace_parts(
        self, table: Table, df: DataFrame, partition_dates: Collection[date] = ()
    ) -> None:
        """Overwrite the partitions listed in `partition_dates` or present in `df`, leaving the others unchanged.

        An inherited table has no partitions in the store yet and is rewritten in full, once. In that case
        `partition_dates` must list every partition to overwrite.
        """
        if table.name in self.state.inherited:
            unchanged_df = self.read(table).where(
                ~col(table.day).isin(*partition_dates)
            )
            self.replace(table, union_all([unchanged_df, df]))
            return
        folders, _ = self._write(table, df, {})
        replaced_partitions = {
            *map(_partition_name, folders),
            *(f"{table.day}={day}" for day in partition_dates),
        }
        retained_folders = [
            folder
            for folder in self._folders(table)
            if _partition_name(folder) not in replaced_partitions
        ]
        self.state.folders[table.name] = retained_folders + folders

    def compact(
        self, table: Table, filter_rows: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the files that multiple batches wrote to a table or partition into fewer, well-sized files.

        `filter_rows` optionally selects the rows to retain.
        """
        batches_per_partition = Counter(map(_partition_name, self._folders(table)))
        fragmented_folders = [
            folder
            for folder in self._folders(table)
            if batches_per_partition[_partition_name(folder)] > 1
        ]
        if fragmented_folders:
            df = self._read(table, fragmented_folders, [])
            df = filter_rows(df) if filter_rows else df
            if not table.day:
                df = (
                    df.repartitionByRange(table.sorted_by)
                    if table.sorted_by
                    else df.hint("rebalance")
                )
            compacted_folders, _ = self._write(replace(table, spread_by=None), df, {})
            self.state.folders[table.name] = (
                sorted(set(self._folders(table)) - set(fragmented_folders))
                + compacted_folders
            )

    def note_highest_ids(self, *tables: Table) -> None:
        """Ensure that `marks` holds each table's maximum id, keyed by the name of its first column.

        Each table is scanned only once in the lifetime of a store; code that assigns ids then advances the mark.
        """
        untracked_tables = {
            table.columns[0]: table
            for table in tables
            if table.columns[0] not in self.marks
        }
        max_id_dfs = [
            self.read(table).agg(
                lit(id_column).alias("name"), F.max(id_column).alias("highest")
            )
            for id_column, table in untracked_tables.items()
        ]
        if max_id_dfs:
            self.marks.update(
                {row.name: row.highest or 0 for row in union_all(max_id_dfs).collect()}
            )

    def raise_mark(self, name: str, value: int | None) -> None:
        """Advance a high-water mark to `value`, ignoring None and lower values."""
        if value is not None:
            self.marks[name] = max(value, self.marks.get(name, value))

    def commit(self, **metrics: int) -> None:
        self.state.figures = metrics
        self._store.publish(self.state)

    def commit_if_changed(self, **metrics: int) -> None:
        if self.state.folders != self._store.state.folders:
            self.commit(**metrics)

    def _write(
        self, table: Table, df: DataFrame, metric_exprs: dict[str, Column]
    ) -> tuple[list[str], dict]:
        folder = f"batch={uuid4().hex}"
        path = f"{self.path(table)}/{folder}"
        df = table.with_day(df.select(*table.columns))
        if table.spread_by:
            shard = pmod(xxhash64(table.spread_by), lit(SHARDS_PER_DAY))
            df = (
                df.withColumn("_share", shard)
                .hint("rebalance", table.day, "_share")
                .drop("_share")
            )
        elif table.day:
            df = df.hint("rebalance", table.day)
        if table.sorted_by:
            df = df.sortWithinPartitions(table.sorted_by)
        df, observation = observe_metrics(df, rows=count("*"), **metric_exprs)
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_PAGE} if table.sorted_by else {}
        )
        df.write.options(**options).parquet(path, partitionBy=table.day)
        metrics = observation.get
        if table.day:
            partitions = [
                name
                for name in Folder(self.spark, path).names()
                if name.startswith(table.day)
            ]
            return [f"{folder}/{partition}" for partition in partitions], metrics
        return [folder] if metrics["rows"] else [], metrics


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open `folder` as a `Store` if it has a commit log, or as plain Parquet tables otherwise."""
    return (
        Store(spark, folder)
        if Folder(spark, str(folder)).holds("commits")
        else Tables(spark, folder)
    )


def _commit_filename(version: int) -> str:
    return f"{version:0{_VERSION_DIGITS}d}.json"


def _partition_name(folder: str) -> str:
    """Return a folder's `<column>=<day or bucket>` suffix, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2]
