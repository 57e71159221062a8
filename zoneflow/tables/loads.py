"""Tables with idempotent incremental loads: retrying a load never duplicates its rows."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zoneflow import storage
from zoneflow.functions.times import as_utc
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.operators.keyed import latest_per_key_high_cardinality, latest_per_key
from zoneflow.operators.task_size import repartition_by_key
from zoneflow.tables.table import Table

LOAD_ID = "load_id"

_LOAD_ID_PREFIX = "after-"


def load_id_after(cursor: datetime | date) -> str:
    """Return the ID of the load that starts from ``cursor``."""
    return _LOAD_ID_PREFIX + as_utc(cursor).replace(tzinfo=None).isoformat().replace(
        ":", ""
    )


class AppendOutcome(StrEnum):
    """The result of an idempotent append."""

    CREATED = "created"
    APPENDED = "appended"
    REPLAYED = "replayed"


class LoadTable(Table):
    """A table partitioned by load ID first, with any other partitions nested under each load.

    Derive the load ID from a value that is stable across restarts, such as the starting cursor
    or a streaming batch ID. A retry then replaces the earlier attempt, regardless of which
    partitions that attempt wrote to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        generated: Sequence[GeneratedColumn] = (),
        rebalance: bool = True,
    ) -> None:
        super().__init__(spark, path, (LOAD_ID, *partition_by), generated, rebalance)

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table with ``schema``, the generated columns and ``load_id`` if none exists."""
        fields = [field for field in schema if field.name != LOAD_ID]
        return super().create_if_absent(
            StructType([*fields, StructField(LOAD_ID, StringType())])
        )

    def write_load(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as the full contents of one load. If the write fails, the previous contents are preserved."""
        folder = self._load_folder(load_id)
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        if storage.exists(self.spark, folder):
            self.replace_loads(df, [load_id])
        else:
            self._write_over(self.conform(df).drop(LOAD_ID), folder)
        storage.create_file(self.spark, self._completion_marker(load_id), b"")

    def replace_loads(self, df: DataFrame, load_ids: Collection[str]) -> None:
        """Overwrite the given loads in a single write. ``df`` must have a ``load_id`` column."""
        self._supersede(self.conform(df), {LOAD_ID: load_ids})

    def has_load(self, load_id: str) -> bool:
        """Return whether the load contains any data files."""
        return bool(
            storage.find_last_match(
                self.spark, f"{storage.escape_glob(self._load_folder(load_id))}/[^._]*"
            )
        )

    def append_once(self, df: DataFrame, load_id: str) -> AppendOutcome:
        """Append a load unless one with the same ID has already completed."""
        if storage.exists(self.spark, self._completion_marker(load_id)):
            self.definition.check(df.withColumn(LOAD_ID, F.lit(load_id)).schema)
            return AppendOutcome.REPLAYED
        created = self.create_if_absent(df.schema)
        self.write_load(df, load_id)
        return AppendOutcome.CREATED if created else AppendOutcome.APPENDED

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load without listing the files of any other."""
        return self.read_folders(
            storage.list_folders(self.spark, self._load_folder(load_id))
        )

    def load_starts(self) -> list[datetime]:
        """Return the starting cursors of the loads whose IDs came from :func:`load_id_after`."""
        load_ids = self.partition_values(LOAD_ID)
        return [
            as_utc(load_id.removeprefix(_LOAD_ID_PREFIX))
            for load_id in load_ids
            if load_id.startswith(_LOAD_ID_PREFIX)
        ]

    def _completion_marker(self, load_id: str) -> str:
        """Return the completion marker's path, which is outside the data folder so it survives compaction."""
        return f"{self.path}/completed/{self._load_folder(load_id).rpartition('/')[2]}"

    def _load_folder(self, load_id: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
            raise ValueError(
                f"a load id may hold letters, digits, '.', '_' and '-', unlike {load_id!r}"
            )
        return f"{self.data_path}/{LOAD_ID}={load_id}"


class VersionedTable(LoadTable):
    """A merge-on-read keyed table: upserts append row versions, and reads select the latest.

    Write cost depends only on the batch size. If reads must be cheap instead, use a
    :class:`~zoneflow.tables.keyed.KeyedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        generated: Sequence[GeneratedColumn] = (),
    ) -> None:
        super().__init__(spark, path, partition_by, generated)
        self.key = tuple(key)

    def upsert(self, batch: DataFrame, order_by: Sequence[str], write_no: int) -> None:
        """Write the batch's latest row for each key. A higher ``write_no`` takes precedence.

        The batch's keys are scanned before its rows, so cache or stage it if it is expensive to compute.
        """
        versions = latest_per_key_high_cardinality(
            batch, self.key, order_by
        ).withColumn("write_no", F.lit(write_no))
        self.write_load(versions, f"write-{write_no}")

    def snapshot(self) -> DataFrame:
        """Return the current row for each key, with its ``write_no`` and the key's ``n_versions``."""
        versions = self.read().drop(LOAD_ID)
        # Each write adds at most one version per key, so there are no hot keys to skew the shuffle.
        repartitioned = repartition_by_key(versions, self.key, versions.count())
        return latest_per_key(
            repartitioned, self.key, ["write_no"], count_as="n_versions"
        )
