"""Landing folders for incoming files, partitioned by landing date:

    feed_polls/landed=2025-12-29/part-*.json

The date comes from the writer's UTC clock rather than from event time, so a late poll lands in today's partition.
Older partitions therefore stop changing, and a run lists only the most recent ones.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    regexp_extract,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from waxtally.functions.times import utc_now
from waxtally.sources.files import Folder
from waxtally.sources.schemas import FEED_POLLS, Table
from waxtally.sources.store import Batch, Store

# A write may span midnight, so a day's partition stays open for this long after the next day starts.
GRACE_PERIOD = timedelta(days=1)
# Sentinel date for files outside any date partition. Every run lists these files.
UNDATED = date(1970, 1, 1)
_DAY_PREFIX = "landed="
_FIRST_OPEN_DAY_KEY_PREFIX = "first open day of "
_JSON_LINES_OPTIONS = {
    "format": "json",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


class EmptyInboxError(ValueError):
    """Raised when no data has landed at all, which means that the upstream producer is not running."""


def taken_files(table: Table) -> Table:
    """Return the table in which a store tracks processed files. A rewritten file counts as new."""
    return Table(
        f"taken_{table.name}",
        "path string, length bigint, modified bigint, landed date",
        day="landed",
    )


def reopen_days(store: Store) -> None:
    """Make subsequent runs list closed date partitions again, to pick up manually added files."""
    batch = store.begin("reopened days")
    batch.state.marks = {
        name: mark
        for name, mark in batch.marks.items()
        if not name.startswith(_FIRST_OPEN_DAY_KEY_PREFIX)
    }
    batch.commit()


class Inbox:
    """The landing folder of one table. Polls use JSON Lines, which any poller can write; other tables use Parquet."""

    def __init__(self, spark: SparkSession, folder: str, table: Table = FEED_POLLS):
        self.spark = spark
        self.folder = folder
        self.table = table
        self._options = (
            _JSON_LINES_OPTIONS if table is FEED_POLLS else {"format": "parquet"}
        )

    def deliver(self, df: DataFrame, day: date | None = None) -> None:
        """Append rows to the landing partition for `day`, which defaults to today."""
        folder = f"{self.folder}/{_DAY_PREFIX}{day or utc_now().date()}"
        df.select(*self.table.columns).write.save(
            folder, mode="append", **self._options
        )

    def read(self) -> DataFrame:
        """Read all landed rows; raise `EmptyInboxError` if there are none."""
        if Folder(self.spark, self.folder).exists():
            df = self._load(self.spark.read)
            if not df.isEmpty():
                return df
        raise EmptyInboxError(f"No {self.table.name} have landed in {self.folder}")

    def take_new(self, batch: Batch) -> DataFrame | None:
        """Read unprocessed files, or return None if there are none. They count as processed once `batch` commits.

        Only open date partitions are listed and anti-joined against the files already processed for those dates.
        """
        if not (folders := self._open_folders(batch)):
            return None
        tracking_table = taken_files(self.table)
        listing = self.spark.read.load(
            list(folders), "binaryFile", recursiveFileLookup=True
        )
        day = regexp_extract("path", rf".*/{_DAY_PREFIX}([0-9-]+)/", 1).try_cast("date")
        landed_files = listing.select(
            "path",
            "length",
            unix_millis("modificationTime"),
            coalesce(day, lit(UNDATED)),
        )
        processed_files = batch.read_parts(tracking_table, set(folders.values()))
        new_files = landed_files.toDF(*tracking_table.columns).join(
            processed_files, tracking_table.columns, "left_anti"
        )
        paths = batch.append(tracking_table, new_files, paths=collect_set("path"))[
            "paths"
        ]
        return self._load(self.spark.read, sorted(paths)) if paths else None

    def stream(self) -> DataFrame:
        """Read the landing folder as a streaming DataFrame."""
        # Spark can stream a single-file table only if its path is a glob pattern.
        pattern = f"{self.folder[:-1]}[{self.folder[-1]}]"
        return self._load(
            self.spark.readStream,
            pattern if Folder(self.spark, self.folder).is_file() else None,
        )

    def _open_folders(self, batch: Batch) -> dict[str, date]:
        """Return the paths to list with their landing dates, and record the first open day for the next batch."""
        root = Folder(self.spark, self.folder)
        landing_dates = {
            name: _parse_landing_date(name)
            for name in root.names()
            if not name.startswith(("_", "."))
        }
        if set(landing_dates.values()) <= {UNDATED}:
            return {self.folder: UNDATED} if landing_dates else {}
        mark_key = _FIRST_OPEN_DAY_KEY_PREFIX + root.uri()
        first_open_day = date.fromordinal(batch.marks.get(mark_key, 1))
        batch.raise_mark(
            mark_key,
            (
                min(max(landing_dates.values()), utc_now().date()) - GRACE_PERIOD
            ).toordinal(),
        )
        return {
            f"{self.folder}/{name}": day
            for name, day in landing_dates.items()
            if day == UNDATED or day >= first_open_day
        }

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: list[str] | str | None = None,
    ) -> DataFrame:
        options = {
            "schema": self.table.ddl,
            "mode": "FAILFAST",
            "recursiveFileLookup": True,
            **self._options,
        }
        return self.table.with_day(reader.load(paths or self.folder, **options))


def _parse_landing_date(name: str) -> date:
    return (
        date.fromisoformat(name.removeprefix(_DAY_PREFIX))
        if name.startswith(_DAY_PREFIX)
        else UNDATED
    )
