"""Load cursors: the timestamp up to which each job has loaded its source."""

from __future__ import annotations

import time
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from zoneflow import scratch, storage
from zoneflow.functions.times import as_utc, from_micros
from zoneflow.operators.keyed import latest_per_key
from zoneflow.tables.table import SUCCESS_MARKER_OPTIONS


class CursorKey(NamedTuple):
    """Composite key that identifies a job."""

    from_dataset_name: str
    to_dataset_name: str
    to_layer: str


CURSOR_KEY = list(CursorKey._fields)
WRITES_PER_VOLUME = 12

_LOG_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CURSOR_KEY]
    + [StructField(name, TimestampType()) for name in ("delta_state", "written_at")]
)


def get_current_cursors(log: DataFrame) -> DataFrame:
    """Return the last written ``delta_state`` per key, even if its value is older, which allows rewinds."""
    return latest_per_key(log, CURSOR_KEY, ["written_at", "delta_state"]).select(
        *CURSOR_KEY, "delta_state"
    )


class CursorStore:
    """Append-only log of cursor writes. Each write has its own folder, so different jobs can write concurrently.

    The log is segmented into numbered volumes. Each starts with a compacted summary of the earlier ones, so a
    lookup reads a bounded number of folders regardless of history length. Methods operate on DataFrames of keys,
    so a single Spark job handles any number of sources.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> DataFrame:
        """Return the full write history, which is empty if the store does not exist yet."""
        return self._read(self._folders("*", "write"))

    def recent(self) -> DataFrame:
        """Return a compacted log containing at least the last two writes per key."""
        return self._read(self._live_folders(self._open_volume()))

    def import_log(self, log: DataFrame) -> None:
        """Import another store's writes, preserving their ``written_at``."""
        (last_write_micros,) = log.agg(F.max(F.unix_micros("written_at"))).first()
        self._append(log.select(*_LOG_SCHEMA.names), last_write_micros or 0)

    def current(self) -> DataFrame:
        """Return the key and current ``delta_state`` of every cursor."""
        return get_current_cursors(self.recent())

    def set(self, cursors: DataFrame) -> None:
        """Store a ``delta_state`` for each given key, with a ``written_at`` later than all existing writes."""
        live_folders = self._live_folders(self._open_volume())
        if len(live_folders) >= WRITES_PER_VOLUME:
            self.consolidate()
        written_at = max(
            time.time_ns() // 1000, _get_last_write_micros(live_folders) + 1
        )
        writes = cursors.select(
            *CURSOR_KEY,
            "delta_state",
            F.timestamp_micros(F.lit(written_at)).alias("written_at"),
        )
        self._append(writes, written_at)

    def get_or_init(self, requested_keys: DataFrame) -> DataFrame:
        """Return a cursor per distinct key in ``requested_keys``, storing ``default_state`` for missing cursors.

        The result includes ``delta_state`` and ``created``, and is checkpointed so later writes do not affect it.
        """
        stored_state = F.max(F.struct("written_at", "delta_state"))["delta_state"]
        cursors = scratch.checkpoint(
            requested_keys.select(
                *CURSOR_KEY, "default_state", F.lit(True).alias("wanted")
            )
            .unionByName(self.recent(), allowMissingColumns=True)
            .groupBy(*CURSOR_KEY)
            .agg(
                F.coalesce(stored_state, F.min("default_state")).alias("delta_state"),
                stored_state.isNull().alias("created"),
                F.bool_or("wanted").alias("wanted"),
            )
            .filter("wanted")
            .drop("wanted")
        )
        new_cursors = cursors.filter("created")
        if not new_cursors.isEmpty():
            self.set(new_cursors)
        return cursors

    def advance(self, cursors: DataFrame) -> None:
        """Like :meth:`set`, but only for the keys whose stored cursor is older or missing."""
        stored_cursors = self.current().withColumnRenamed("delta_state", "stored_state")
        should_advance = F.col("stored_state").isNull() | (
            F.col("delta_state") > F.col("stored_state")
        )
        self.set(
            cursors.join(stored_cursors, CURSOR_KEY, "left").filter(should_advance)
        )

    def rewind(self, layer: str, target_time: datetime) -> None:
        """Reset a layer's cursors that are past ``target_time`` to that time, so their jobs reload from there."""
        target_state = F.lit(as_utc(target_time))
        cursors_to_rewind = self.current().filter(
            (F.col("to_layer") == layer) & (F.col("delta_state") > target_state)
        )
        self.set(cursors_to_rewind.withColumn("delta_state", target_state))

    def consolidate(self) -> None:
        """Compact the log into a summary that starts the next volume. Other jobs can run concurrently."""
        volume = self._open_volume()
        live_folders = self._live_folders(volume)
        latest_first = Window.partitionBy(*CURSOR_KEY).orderBy(
            F.desc("written_at"), F.desc("delta_state")
        )
        ranked = (
            self._read(live_folders)
            .distinct()
            .withColumn("rank", F.row_number().over(latest_first))
        )
        _write(
            ranked.filter("rank <= 2"),
            self._folder(
                volume + 1,
                _format_folder_name("summary", _get_last_write_micros(live_folders)),
            ),
        )
        storage.create_file(
            self.spark,
            self._folder(volume + 1, "_OPENED"),
            "\n".join(live_folders).encode(),
        )

    def _append(self, writes: DataFrame, last_write_micros: int) -> None:
        """Append to the open volume, repeating after a concurrent rollover so that no summary misses the write."""
        name = _format_folder_name("write", last_write_micros)
        written_volume = None
        while written_volume != (volume := self._open_volume()):
            _write(writes, self._folder(volume, name))
            written_volume = volume
            writes = self._read({name: self._folder(volume, name)})

    def _open_volume(self) -> int:
        def is_unopened(volume: int) -> bool:
            return not storage.exists(self.spark, self._folder(volume, "_OPENED"))

        upper_bound = 1
        while not is_unopened(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unopened)
            - 1
        )

    def _live_folders(self, volume: int) -> dict[str, str]:
        """Return a volume's folders, plus late writes to the previous volume that are missing from the summary."""
        if not volume:
            return self._folders(volume, "*")
        compacted_names = storage.read_text(
            self.spark, self._folder(volume, "_OPENED")
        ).split()
        folders = self._folders(volume - 1, "write") | self._folders(volume, "*")
        return {
            name: folder
            for name, folder in folders.items()
            if name not in compacted_names
        }

    def _folders(self, volume: int | str, kind: str) -> dict[str, str]:
        """Return the paths of committed folders of the given kind, keyed by folder name."""
        pattern = f"{storage.escape_glob(self.path)}/volume-{volume}/{kind}-*"
        folders = storage.list_folders(self.spark, pattern)
        return {
            path.rpartition("/")[2]: path
            for path in folders
            if storage.exists(self.spark, f"{path}/_SUCCESS")
        }

    def _folder(self, volume: int, name: str) -> str:
        return f"{self.path}/volume-{volume}/{name}"

    def _read(self, folders: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(*folders.values())


class CursorPosition(NamedTuple):
    """A cursor's timestamp, whether its last write was a rewind, and that write's time (``None`` for a new cursor)."""

    state: datetime
    rewound: bool = False
    written_at: datetime | None = None


@dataclass(frozen=True)
class Cursor:
    """The cursor of a single job."""

    store: CursorStore
    key: CursorKey
    default: datetime

    def get(self) -> datetime:
        """Return the stored timestamp in UTC. On first use, store and return the default."""
        return self.position().state

    def position(self) -> CursorPosition:
        """Like :meth:`get`, but also report whether the last write rewound the cursor."""
        writes = self.store.recent()
        for name, value in self.key._asdict().items():
            writes = writes.filter(F.col(name) == value)
        writes_micros = writes.select(
            *(F.unix_micros(name).alias(name) for name in ("written_at", "delta_state"))
        )
        # Deduplicate, since jobs that open a volume concurrently each leave a summary with the same writes.
        latest_writes = writes_micros.orderBy(
            F.desc("written_at"), F.desc("delta_state")
        ).take(WRITES_PER_VOLUME)
        latest_writes = list(dict.fromkeys(latest_writes))[:2]
        if not latest_writes:
            self.set(self.default)
            return CursorPosition(as_utc(self.default))
        last_write = latest_writes[0]
        previous_write = latest_writes[-1]
        rewound = last_write.delta_state < previous_write.delta_state
        return CursorPosition(
            from_micros(last_write.delta_state),
            rewound,
            from_micros(last_write.written_at),
        )

    def set(self, state: datetime) -> None:
        """Store a new timestamp, which may advance or rewind the cursor."""
        values = {**self.key._asdict(), "delta_state": as_utc(state)}
        single_row = self.store.spark.range(1, numPartitions=1)
        self.store.set(
            single_row.select(
                *(F.lit(value).alias(name) for name, value in values.items())
            )
        )


def _write(writes: DataFrame, folder: str) -> None:
    writes.to(_LOG_SCHEMA).write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)


def _format_folder_name(kind: str, last_write_micros: int) -> str:
    """Build a unique folder name that embeds its last write time, so finding the latest needs no data scan."""
    return f"{kind}-{max(last_write_micros, 0)}-{uuid.uuid4().hex}"


def _get_last_write_micros(folders: dict[str, str]) -> int:
    return max((int(name.split("-")[1]) for name in folders), default=0)
