"""Change feeds, and tables that support change data capture for every write mode."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from zoneflow import scratch, storage
from zoneflow.functions.expressions import column
from zoneflow.functions.times import as_utc, from_micros, utc_date_sql
from zoneflow.operators.changes import (
    changes_between,
    diff_to_changes,
    live_rows,
    row_differences,
)
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.tables.table import Partition, PartitionFilter, Table

COMMIT_DAY = GeneratedColumn("commit_day", "date", utc_date_sql("commit_timestamp"))
COMMIT_VERSION = "commit_version"
MIN_COMMIT_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)

_CHANGE_SCHEMA = "commit_version BIGINT, commit_timestamp TIMESTAMP, change_type STRING"
_MAX_ENUMERATED_DAYS = 100


class ChangeFeed:
    """A table's change records, partitioned by commit day and version so range reads can prune partitions."""

    def __init__(self, table: Table, partition_by: Sequence[str] = ()) -> None:
        partition_by = (COMMIT_DAY.name, COMMIT_VERSION, *partition_by)
        self.path = f"{table.path}/changes"
        self._stored = Table(
            table.spark, self.path, partition_by, [COMMIT_DAY], rebalance=False
        )

    def create_if_absent(self, row_schema: StructType) -> None:
        """Create an empty feed for ``row_schema`` if none exists, so consumers can read it immediately."""
        self._stored.create_if_absent(
            StructType([*DataType.fromDDL(_CHANGE_SCHEMA), *row_schema])
        )

    def read(self) -> DataFrame:
        """Read all changes."""
        return self._read({})

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the changes committed between ``start`` (exclusive) and ``end`` (inclusive), if any."""
        return changes_between(self._read(self._days(start, end)), start, end)

    def versions(self, first: int, last: int) -> DataFrame:
        """Read the changes of commit versions ``first`` through ``last``, inclusive."""
        return self._read(
            {
                COMMIT_VERSION: set(
                    map(str, range(max(first, 1), min(last, self.last_version()) + 1))
                )
            }
        )

    def last_version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return self._last_commit()[1]

    def settled_until(self, now: datetime) -> datetime:
        """Return how far a consumer can safely advance its cursor at ``now``, even while a producer is running.

        A commit is timestamped when it starts but becomes visible only when it completes. An in-flight commit's
        timestamp may therefore precede ``now``, but not that of the latest visible commit.
        """
        day, version = self._last_commit()
        last_commit = self._read(
            {COMMIT_DAY.name: {day}, COMMIT_VERSION: {str(version)}}
        )
        first_row = last_commit.select(F.unix_micros("commit_timestamp")).first()
        return min(as_utc(now), from_micros(first_row[0] if first_row else 0))

    def recover(self) -> None:
        """Finish a commit that was interrupted during its partition swap."""
        self._stored.recover()

    def record(self, changes: DataFrame) -> None:
        """Store complete commits with preassigned, increasing versions and timestamps, replacing any earlier copy."""
        self._stored.replace_partitions(changes.hint("rebalance", COMMIT_VERSION))

    def commit(self, changes: DataFrame, committed_at: datetime | None = None) -> int:
        """Record rows, each with its ``change_type``, as the next commit, and return its version.

        ``committed_at`` defaults to now. A consumer whose cursor has already passed it will miss the commit.
        """
        version, timestamp = self._next_commit(committed_at)
        commit_columns = {
            COMMIT_VERSION: F.lit(version).cast("long"),
            "commit_timestamp": F.lit(timestamp),
        }
        self._stored.replace_partitions(changes.withColumns(commit_columns))
        return version

    def _read(self, partition_filter: PartitionFilter) -> DataFrame:
        folders = [
            part.folder
            for part in self._stored.partitions(COMMIT_VERSION, partition_filter)
        ]
        return self._stored.read_folders(folders).drop(COMMIT_DAY.name)

    def _days(self, start: datetime, end: datetime) -> PartitionFilter:
        """Build a day filter capped at the last commit. Enumerate short ranges; list partitions for long ones."""
        first = as_utc(start).date()
        last = min(as_utc(end), as_utc(self._last_commit()[0])).date()
        if (last - first).days < _MAX_ENUMERATED_DAYS:
            return {
                COMMIT_DAY.name: {
                    str(first + timedelta(n)) for n in range((last - first).days + 1)
                }
            }
        days = self._stored.partition_values(COMMIT_DAY.name)
        return {
            COMMIT_DAY.name: {day for day in days if str(first) <= day <= str(last)}
        }

    def _last_commit(self) -> tuple[str, int]:
        """Return the last commit's day and version. Search older days only if a failed job left the newest empty."""
        spark = self._stored.spark
        all_days_glob = f"{storage.escape_glob(self._stored.data_path)}/*=*"
        latest_day_path = storage.find_last_match(spark, all_days_glob)
        commit_path = None
        for day_glob in (
            (storage.escape_glob(latest_day_path), all_days_glob)
            if latest_day_path
            else ()
        ):
            # Names sort lexicographically, so the highest version is the last of those with the most digits.
            n_digits = 1
            while matched_path := storage.find_last_match(
                spark, f"{day_glob}/{COMMIT_VERSION}={'?' * n_digits}*"
            ):
                commit_path = matched_path
                n_digits = len(matched_path.rpartition("=")[2]) + 1
            if commit_path:
                day, version = Partition.of(
                    commit_path, [COMMIT_DAY.name, COMMIT_VERSION]
                ).values.values()
                return day, int(version)
        return "0001-01-01", 0

    def _next_commit(self, committed_at: datetime | None) -> tuple[int, datetime]:
        """Return the next version and a timestamp no earlier than the last commit's day, even under clock skew."""
        self.recover()
        day, version = self._last_commit()
        return version + 1, max(as_utc(committed_at or datetime.now(UTC)), as_utc(day))


class ChangeCaptureTable(Table):
    """A table with one partition column that records every write in ``changes`` once the feed is enabled.

    Each write diffs the old and new contents of the partitions it replaces, so its cost scales with those partitions.
    A merge derives its changes without a diff, and an upsert diffs only the rows that it replaces.
    """

    key: Sequence[str] = ()

    @property
    def changes(self) -> ChangeFeed:
        """The change feed, created by the first write after :meth:`publish_changes`."""
        return ChangeFeed(self)

    def publishes_changes(self) -> bool:
        """Return whether the feed is enabled. The setting is stored with the table, so it applies to every job."""
        return storage.exists(self.spark, f"{self.changes.path}/announced")

    def publish_changes(self) -> None:
        """Enable the feed. The next write first records an initial snapshot of any rows in the table at that time."""
        if not self.publishes_changes():
            self._announce()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(super().append, df, lambda _: self.read_folders([]))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. ``df`` may be read from this table."""
        self._write(super().overwrite, df, lambda _: Table.read(self))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""

        def read_replaced(new: DataFrame) -> DataFrame:
            [partition_col] = self.definition.partition_by
            values = (
                new.select(column(partition_col).cast("string")).distinct().collect()
            )
            return self.read_partitions(partition_col, {value for (value,) in values})

        self._write(super().replace_partitions, df, read_replaced)

    def _replace_and_record(self, df: DataFrame, changes: DataFrame) -> None:
        """Like :meth:`replace_partitions`, but record precomputed ``changes`` instead of computing a diff."""
        self._catch_up()
        with scratch.staged(changes, "changes") as staged:
            if not staged.isEmpty():
                self._commit(staged, lambda: Table.replace_partitions(self, df))

    def _content(self, df: DataFrame) -> DataFrame:
        """Drop the columns used only for the storage layout."""
        return df.drop(
            *(generated_col.name for generated_col in self.definition.generated)
        )

    def _write(
        self,
        write: Callable[[DataFrame], None],
        df: DataFrame,
        read_replaced: Callable[[DataFrame], DataFrame],
    ) -> None:
        if not self.publishes_changes():
            write(df)
            return
        with scratch.staged(self.conform(df), "published") as new:
            self._catch_up()
            self._publish(
                self._content(read_replaced(new)),
                self._content(new),
                lambda: write(new),
            )

    def _publish(
        self,
        old: DataFrame,
        new: DataFrame,
        write: Callable[[], None],
        inserted: DataFrame | None = None,
    ) -> None:
        """Write and commit if ``new`` differs from ``old``, or if rows are ``inserted`` with keys absent from both."""
        with scratch.staged(row_differences(old, new), "differences") as differences:
            if not differences.isEmpty() or (
                inserted is not None and not inserted.isEmpty()
            ):
                self._commit(diff_to_changes(differences, self.key, inserted), write)

    def _commit(self, changes: DataFrame, write: Callable[[], None]) -> None:
        self._announce()
        write()
        self.changes.commit(changes)

    def _announcement(self) -> str:
        return f"{self.changes.path}/announced/{self.changes.last_version() + 1}"

    def _announce(self) -> None:
        storage.create_file(self.spark, self._announcement(), b"")

    def _catch_up(self) -> None:
        """Reconcile the feed with the table if an intent marker has no matching commit, as after a failed job."""
        self.changes.create_if_absent(self._content(self.read_folders([])).schema)
        self.changes.recover()
        if storage.exists(self.spark, self._announcement()):
            self._publish(
                live_rows(self.changes.read()),
                self._content(Table.read(self)),
                lambda: None,
            )
