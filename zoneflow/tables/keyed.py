"""Copy-on-write tables whose files hold one row per key after every write."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from zoneflow import scratch, storage
from zoneflow.functions.expressions import (
    all_not_null,
    bind,
    column,
    count_at_most,
    quote_name,
)
from zoneflow.operators.columns import GeneratedColumn, with_generated
from zoneflow.operators.keyed import (
    N_STORED,
    REPLACED,
    distinct_keys,
    replace_by_key,
    upsert,
)
from zoneflow.operators.merge import Expression, as_column, prepare_merge
from zoneflow.tables.feed import ChangeCaptureTable
from zoneflow.tables.loads import LoadTable
from zoneflow.tables.table import PartitionValue, Table

KEY_RANGE = "key_range"
# Keys per range is about this factor times sqrt(total keys): 2,500 for 100,000 keys, or 800,000 for ten billion.
RANGE_SIZE_FACTOR = 8

_MIN_BIGINT = -(2**63)


class KeyedTable(ChangeCaptureTable):
    """A table that rewrites the partitions affected by a write, without reading or listing any others.

    Its single ``partition`` column must be derived from the key, such as the date of a key timestamp, so that rows
    never move between partitions. If there is no such column, use a :class:`RangePartitionedTable`. A failed write
    leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str | GeneratedColumn,
    ) -> None:
        generated = [partition] if isinstance(partition, GeneratedColumn) else []
        self.partition = partition.name if generated else partition
        super().__init__(spark, path, [self.partition], generated)
        self.key = list(key)
        self.rejected = LoadTable(spark, f"{self.path}/rejected")

    def upsert(
        self,
        batch: DataFrame,
        order_by: Sequence[str],
        load_id: str | None = None,
        keep_newer: bool = False,
    ) -> set[PartitionValue]:
        """Apply :func:`~zoneflow.operators.keyed.upsert` and return the rewritten partitions.

        Rows with a null key column are written to ``rejected`` under ``load_id``; a retry replaces that load.
        The batch's keys are scanned before its rows, so cache or stage it if it is expensive to compute.
        """
        batch = self.conform(batch)
        has_valid_key = all_not_null(self.key)
        counts = batch.groupBy(has_valid_key, self._partition_value()).count().collect()
        affected_partitions = {
            value: n_rows for is_valid, value, n_rows in counts if is_valid
        }
        if len(affected_partitions) == len(counts):
            self.rejected.create_if_absent(batch.schema)
        else:
            self.rejected.write_load(
                batch.filter(~has_valid_key), load_id or uuid.uuid4().hex
            )

        batch = batch.filter(has_valid_key)
        existing = self.read_partitions(self.partition, affected_partitions)
        feed_enabled = self.publishes_changes()
        upserted = self._laid_out(
            upsert(
                existing, batch, self.key, order_by, keep_newer, traced=feed_enabled
            ),
            batch,
        )
        if feed_enabled:
            self._publish_upsert(upserted)
        else:
            self.replace_partitions(upserted)
        return set(affected_partitions)

    def replace(self, batch: DataFrame) -> None:
        """Replace all existing rows that share a key with the batch, without deduplicating.

        A key may identify a group of rows here, such as those of one fetch window. Partitions that contain
        none of the batch's keys (the common case) are only appended to.
        """
        batch = self.conform(batch)
        affected_partitions = (
            self._partitions_of(batch) if self.has_partitions() else set()
        )
        conflicts = self.partition_values(
            self.partition, {self.partition: affected_partitions}
        )
        if conflicts:
            existing_keys = distinct_keys(
                self.read_partitions(self.partition, conflicts),
                sorted({*self.key, self.partition}),
            )
            conflicts = self._partitions_of(
                existing_keys.join(
                    distinct_keys(batch, self.key), self.key, "left_semi"
                )
            )
        if not conflicts:
            self.append(batch)
            return
        value = self._partition_value()
        has_conflict = F.when(value.isNull(), None in conflicts).otherwise(
            value.isin(list(conflicts - {None}))
        )
        existing = self.read_partitions(self.partition, conflicts)
        self.replace_partitions(
            replace_by_key(existing, batch.filter(has_conflict), self.key)
        )
        if affected_partitions != conflicts:
            self.append(batch.filter(~has_conflict))

    def merge(
        self,
        source: DataFrame,
        update: Mapping[str, Expression],
        insert: Mapping[str, Expression],
        condition: Expression | None = None,
    ) -> None:
        """Apply :func:`~zoneflow.operators.merge.merge_into` to the table, which must exist.

        Without ``condition``, rows are matched and inserted using the source's key columns, and only their
        partitions are rewritten. With one, any row may match, so all partitions are rewritten. ``update`` may include
        a key or partition column, but the merge fails if its value would change in any row. The change feed, if
        enabled, records the preimage and postimage of every matched row, even if they are identical.
        """
        guarded_updates = {
            name: _assert_unchanged(name, update[name])
            for name in {*self.key, self.partition} & update.keys()
        }
        self.recover()
        if condition is None:
            on, target = self.key, self.read_touched(source)
            insert = {
                **insert,
                **{name: f"source.{quote_name(name)}" for name in self.key},
            }
        else:
            on, target = condition, self.read()
        merge = prepare_merge(
            self._content(target), source, on, {**update, **guarded_updates}, insert
        )
        merged = self._laid_out(
            merge.rows(), source if condition is None else merge.rows()
        )
        if self.publishes_changes():
            self._replace_and_record(merged, merge.changes())
        else:
            self.replace_partitions(merged)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that the keys in ``df`` map to."""
        affected_partitions = (
            self._partitions_of(self._placed(self._keys_of(df)))
            if self.has_partitions()
            else set()
        )
        return self.read_partitions(self.partition, affected_partitions)

    def has_partitions(self) -> bool:
        """Return whether any partitions have been written."""
        return bool(
            storage.find_last_match(
                self.spark, f"{storage.escape_glob(self.data_path)}/*=*"
            )
        )

    def _publish_upsert(self, traced: DataFrame) -> None:
        """Write a traced upsert and record its changes. New keys are inserts, so only replaced rows are diffed."""
        with scratch.staged(traced, "upserted") as staged:
            upserted = staged.drop(N_STORED, REPLACED)
            if not staged.filter(F.col(N_STORED) > 1).isEmpty():
                # Other write modes can store duplicate keys. The trace holds one row per key, so diff whole partitions.
                self.replace_partitions(upserted)
                return
            self._catch_up()
            data_columns = [column(name) for name in self._content(upserted).columns]
            matched = staged.filter(F.col(REPLACED).isNotNull())
            self._publish(
                old=matched.select(f"{REPLACED}.*").select(data_columns),
                new=matched.select(data_columns),
                write=lambda: Table.replace_partitions(self, upserted),
                inserted=staged.filter(F.col(N_STORED) == 0).select(data_columns),
            )

    def _laid_out(self, df: DataFrame, incoming: DataFrame) -> DataFrame:
        """Prepare the complete partitions in ``df`` for writing. All new keys must appear in ``incoming``."""
        return df

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*map(column, self.key)).to(self.definition.schema)

    def _placed(self, df: DataFrame) -> DataFrame:
        return with_generated(df, self.definition.generated)

    def _partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        return {
            value
            for (value,) in df.select(self._partition_value()).distinct().collect()
        }

    def _partition_value(self) -> Column:
        return column(self.partition).cast("string")


class RangePartitionedTable(KeyedTable):
    """A keyed table with no natural partition column, partitioned into key ranges that split as it grows.

    A single integer key is partitioned by value, so increasing IDs affect only the last range; other keys are hashed.
    Each partition is named after its lower bound, so no separate index is needed. New boundaries are sampled from
    the incoming keys by hash, which makes the layout deterministic for the given data.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path, key, KEY_RANGE)

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table with ``schema`` plus ``key_range`` if none exists."""
        fields = [field for field in schema if field.name != KEY_RANGE]
        return super().create_if_absent(
            StructType([*fields, StructField(KEY_RANGE, LongType())])
        )

    def read(self) -> DataFrame:
        """Read all rows, without the ``key_range`` column."""
        return super().read().drop(KEY_RANGE)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, assigning ``key_range`` from the current ranges if it is missing."""
        self.recover()
        return super().conform(df if KEY_RANGE in df.columns else self._placed(df))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. ``df`` may be read from this table."""
        df = self.conform(df.drop(KEY_RANGE))
        super().overwrite(self._placed(df, self._new_starts(df)))

    def replace(self, batch: DataFrame) -> None:
        """Replace all existing rows that share a key with the batch, without deduplicating."""
        batch = self.conform(batch)
        self.replace_partitions(
            self._laid_out(
                replace_by_key(self.read_touched(batch), batch, self.key), batch
            )
        )

    def _laid_out(self, df: DataFrame, incoming: DataFrame) -> DataFrame:
        return self._placed(df, self._new_starts(incoming))

    def _content(self, df: DataFrame) -> DataFrame:
        return df.drop(KEY_RANGE)

    def _placed(self, df: DataFrame, new_starts: Sequence[int] = ()) -> DataFrame:
        starts = sorted({*self._starts(), *new_starts})
        bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<long>")
        start = bind(
            self._position(df),
            lambda pos: F.element_at(bounds, count_at_most(bounds, pos, len(starts))),
        )
        return df.withColumn(KEY_RANGE, start)

    def _starts(self) -> set[int]:
        return {_MIN_BIGINT, *map(int, self.partition_values(KEY_RANGE))}

    def _new_starts(self, incoming: DataFrame) -> list[int]:
        """Sample split points from the incoming keys, excluding the lowest in each range.

        A split range must keep at least one row, or it would not be overwritten and its stale files would remain.
        """
        keys = self._keys_of(incoming)
        n_rows = (RANGE_SIZE_FACTOR * len(self._starts())) ** 2 + keys.count()
        position = self._position(keys)
        is_sampled = (
            F.xxhash64(position) % math.ceil(RANGE_SIZE_FACTOR * math.sqrt(n_rows)) == 0
        )
        ranges = (
            self._placed(keys)
            .groupBy(KEY_RANGE)
            .agg(F.collect_set(F.when(is_sampled, position)), F.min(position))
        )
        return [
            start
            for _, candidates, lowest in ranges.collect()
            for start in candidates
            if start != lowest
        ]

    def _position(self, df: DataFrame) -> Column:
        if len(self.key) == 1 and isinstance(
            df.schema[self.key[0]].dataType, IntegralType
        ):
            return F.coalesce(column(self.key[0]).cast("long"), F.lit(_MIN_BIGINT))
        return F.xxhash64(*map(column, self.key))


def _assert_unchanged(name: str, value: Expression) -> Column:
    current_value = F.col(f"target.{quote_name(name)}")
    error = F.raise_error(
        F.lit(f"a merge cannot update the key or partition column {name}")
    )
    return F.when(current_value.eqNullSafe(as_column(value)), current_value).otherwise(
        error
    )
