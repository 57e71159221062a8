"""Tables that record each load, or each versioned batch of upserts, in a change feed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow import scratch, storage
from zoneflow.functions.times import as_utc
from zoneflow.operators.changes import (
    CHANGE_COLUMNS,
    DELETE,
    INSERT,
    is_addition,
    compute_upsert_changes,
)
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.operators.keyed import distinct_keys, latest_per_key
from zoneflow.session import small_frame
from zoneflow.tables.feed import COMMIT_DAY, COMMIT_VERSION, ChangeFeed
from zoneflow.tables.keyed import KeyedTable
from zoneflow.tables.loads import LOAD_ID, LoadTable
from zoneflow.tables.table import Partition, PartitionFilter

# Marker file written to a commit's folder instead of data files. Contains the commit timestamp.
_IN_PLACE = "_IN_PLACE"


class LoadFeed(ChangeFeed):
    """The change feed of a load table, in which every commit replaces entire loads.

    The inserts of a new load are read *in place* from the load's own files rather than stored twice. They are copied
    into the feed only when that load is about to be replaced.
    """

    def __init__(self, table: LoadTable) -> None:
        super().__init__(table, [LOAD_ID])
        self._table = table

    def load_ids(self) -> set[str]:
        """Return the IDs of all loads changed by any commit."""
        return self._stored.partition_values(LOAD_ID)

    def latest(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Return each load's changes from the latest commit that changed it. Defaults to all loads."""
        return self._read_parts(self._latest_parts(load_ids))

    def changed_since(self, load_id: str, since: datetime) -> bool:
        """Return whether a commit after ``since`` changed the load."""
        parts = self._stored.partitions(
            LOAD_ID, {**self._days(since, datetime.max), LOAD_ID: {load_id}}
        )
        if not parts:
            return False
        latest_part = max(parts, key=_get_partition_version)
        if timestamp := self._time_in_place(latest_part):
            return timestamp > as_utc(since)
        return (
            not self._read_parts([latest_part])
            .filter(F.col("commit_timestamp") > F.lit(as_utc(since)))
            .isEmpty()
        )

    def commit_in_place(
        self, load_id: str, committed_at: datetime | None = None
    ) -> None:
        """Record a load's rows as inserts without copying them. The load must have no earlier commits."""
        version, timestamp = self._next_commit(committed_at)
        folder = f"{self._stored.data_path}/{COMMIT_DAY.name}={timestamp.date()}/{COMMIT_VERSION}={version}"
        storage.create_folder(
            self._table.spark,
            folder,
            f"{LOAD_ID}={load_id}/{_IN_PLACE}",
            str(timestamp).encode(),
        )

    def detach(self, load_ids: Collection[str] | None = None) -> None:
        """Materialize in-place commits in the feed so their loads can be safely modified. Defaults to all loads."""
        if parts := [
            part for part in self._latest_parts(load_ids) if self._time_in_place(part)
        ]:
            self._stored.replace_partitions(self._read_parts(parts))
            # Partitions of empty commits were not overwritten, so their markers must be cleared explicitly.
            for part in filter(self._time_in_place, parts):
                self._stored.clear(part)

    def _read(self, partition_filter: PartitionFilter) -> DataFrame:
        return self._read_parts(self._stored.partitions(LOAD_ID, partition_filter))

    def _latest_parts(self, load_ids: Collection[str] | None) -> list[Partition]:
        parts = self._stored.partitions(
            LOAD_ID, {} if load_ids is None else {LOAD_ID: load_ids}
        )
        return list(
            {
                part.values[LOAD_ID]: part
                for part in sorted(parts, key=_get_partition_version)
            }.values()
        )

    def _read_parts(self, parts: Sequence[Partition]) -> DataFrame:
        part_times = [(part, self._time_in_place(part)) for part in parts]
        stored = self._stored.read_folders(
            [part.folder for part, ts in part_times if not ts]
        ).drop(COMMIT_DAY.name)
        in_place = [
            (part.values[LOAD_ID], _get_partition_version(part), ts, INSERT)
            for part, ts in part_times
            if ts
        ]
        if not in_place:
            return stored
        commits = small_frame(
            stored.sparkSession,
            in_place,
            stored.select(LOAD_ID, *CHANGE_COLUMNS).schema.toDDL(),
        )
        load_rows = self._table.read_partitions(
            LOAD_ID, {load_id for load_id, *_ in in_place}
        )
        # The commit metadata is safe to broadcast: one small row per listed partition.
        return stored.unionByName(load_rows.join(F.broadcast(commits), LOAD_ID))

    def _time_in_place(self, part: Partition) -> datetime | None:
        spark = self._table.spark
        marker = f"{part.folder}/{_IN_PLACE}"
        return (
            as_utc(storage.read_text(spark, marker))
            if storage.exists(spark, marker)
            else None
        )


class TrackedTable(LoadTable):
    """A load table with a change feed, ``changes``. Only the two ``commit`` methods record their writes.

    Deletes are derived from the feed, not from the table. If a job fails after writing only one of
    the two, a retry therefore makes them consistent again without altering commits that a
    consumer has already read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        generated: Sequence[GeneratedColumn] = (),
        rebalance: bool = True,
    ) -> None:
        super().__init__(spark, path, partition_by, generated, rebalance)
        self.changes = LoadFeed(self)

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table and its change feed if they do not exist."""
        created = super().create_if_absent(schema)
        self.changes.create_if_absent(self.definition.schema)
        return created

    def recover(self) -> None:
        """Finish an interrupted write to the table or to its feed."""
        super().recover()
        self.changes.recover()

    def recorded_rows(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Reconstruct the given loads (default: all) from the feed, which excludes interrupted writes.

        Commits replace entire loads, so this reads the inserts of each load's latest commit and needs no shuffle.
        """
        return self.changes.latest(load_ids).filter(is_addition()).drop(*CHANGE_COLUMNS)

    def replace_loads(self, df: DataFrame, load_ids: Collection[str]) -> None:
        """Replace loads without recording changes. Earlier commits keep their rows."""
        self.recover()
        self.changes.detach(load_ids)
        super().replace_loads(df, load_ids)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows without recording changes. Earlier commits keep their rows."""
        self.recover()
        self.changes.detach()
        super().overwrite(df)

    def commit_load(
        self, df: DataFrame, load_id: str, committed_at: datetime | None = None
    ) -> None:
        """Write a load, recording its rows as inserts and those of an earlier attempt as deletes.

        A new load stores each row only once. ``df`` may be read from the load that it replaces.
        """
        is_new = not storage.exists(self.spark, self._load_folder(load_id))
        self.write_load(df, load_id)
        if not is_new:
            # Use a literal load ID: Spark can skip the sort when it knows the partition columns are constant.
            written = self.read_load(load_id).withColumn(LOAD_ID, F.lit(load_id))
            self.changes.commit(
                _build_replacement_changes(self.recorded_rows({load_id}), written),
                committed_at,
            )
        elif self.has_load(load_id):
            self.changes.commit_in_place(load_id, committed_at)

    def commit_overwrite(
        self, df: DataFrame, load_id: str, committed_at: datetime | None = None
    ) -> None:
        """Overwrite the table with a single load, recording the old rows as deletes and the new as inserts.

        The feed is written first so that an interrupted job leaves a record of the intended write.
        """
        added = self.conform(df.withColumn(LOAD_ID, F.lit(load_id)))
        self.changes.detach()
        version = self.changes.commit(
            _build_replacement_changes(self.recorded_rows(), added), committed_at
        )
        super().overwrite(
            self.changes.versions(version, version)
            .filter(is_addition())
            .drop(*CHANGE_COLUMNS)
        )


def upsert_with_changes(table: KeyedTable, commits: DataFrame) -> ChangeFeed:
    """Apply a series of upserts to a keyed table in one batch, and record the changes of each.

    See :func:`~zoneflow.operators.changes.compute_upsert_changes` for the format of ``commits``. The feed is written
    first and already recorded commits are skipped, so the latest call is safe to retry after a failure at any point.
    """
    if table.publishes_changes():
        raise ValueError("the table numbers its own commits; call its upsert instead")
    feed = table.changes
    feed.recover()
    table.recover()
    with scratch.staged(commits, "commits") as staged:
        latest = latest_per_key(
            staged.drop("commit_timestamp"), table.key, ["commit_version"]
        ).drop("commit_version")
        table.create_if_absent(latest.schema)
        existing = table.read_touched(staged).select(*latest.columns)
        affected = existing.join(
            distinct_keys(staged, table.key), table.key, "left_semi"
        )
        feed.record(
            compute_upsert_changes(affected, staged, table.key).filter(
                F.col("commit_version") > feed.last_version()
            )
        )
        table.replace(latest)
    return feed


def _build_replacement_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    return added.withColumn("change_type", F.lit(INSERT)).unionByName(
        removed.withColumn("change_type", F.lit(DELETE))
    )


def _get_partition_version(part: Partition) -> int:
    return int(part.values[COMMIT_VERSION])
