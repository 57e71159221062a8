"""A Parquet table whose schema, partitioning and generated columns are fixed by its first write."""

from __future__ import annotations

import json
import re
import weakref
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from zoneflow import scratch, storage
from zoneflow.functions.expressions import quote_name
from zoneflow.operators.columns import GeneratedColumn, with_generated

# A partition column's value as a string, parsed from its directory name, or None for null.
PartitionValue = str | None

# Maps partition column names to the values to select.
PartitionFilter = Mapping[str, Collection[PartitionValue]]

# Writer option that enables the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_RECOVERED_MARKER = "_RECOVERED"

# Spark caches file listings for catalog tables. Track the sessions and table names to refresh after a write, by path.
_sql_names: weakref.WeakKeyDictionary[
    SparkContext, dict[str, set[tuple[SparkSession, str]]]
]
_sql_names = weakref.WeakKeyDictionary()


class SchemaMismatchError(ValueError):
    """The incoming schema does not match the target table's schema."""


class InterruptedWriteError(RuntimeError):
    """The table cannot be read because a write has committed only some of its partitions."""


class Partition(NamedTuple):
    """A partition directory and the partition values encoded in its path."""

    folder: str
    values: dict[str, PartitionValue]

    @classmethod
    def of(cls, folder: str, partition_cols: Sequence[str]) -> Self:
        """Parse a path that ends with one ``name=value`` segment for each of ``partition_cols``."""
        values = (
            unquote(segment.rpartition("=")[2])
            for segment in folder.split("/")[-len(partition_cols) :]
        )
        return cls(
            folder,
            dict(
                zip(
                    partition_cols,
                    (
                        None if value == _NULL_PARTITION_NAME else value
                        for value in values
                    ),
                    strict=True,
                )
            ),
        )


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata, stored separately because Parquet directories do not enforce a schema."""

    schema: StructType
    partition_by: tuple[str, ...]
    generated: tuple[GeneratedColumn, ...]

    def to_json(self) -> str:
        """Serialize the definition to JSON."""
        payload = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "generated": self.generated,
        }
        return json.dumps(payload, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a definition produced by :meth:`to_json`."""
        payload = json.loads(text)
        generated = tuple(GeneratedColumn(*spec) for spec in payload["generated"])
        return cls(
            StructType.fromJson(payload["schema"]),
            tuple(payload["partition_by"]),
            generated,
        )

    def check(self, incoming_schema: StructType) -> None:
        """Raise :class:`SchemaMismatchError` listing any mismatched columns. Column order is ignored."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        actual_types = {
            field.name: field.dataType.simpleString() for field in incoming_schema
        }
        optional_cols = {column.name for column in self.generated}
        errors = [
            f"{name} is missing"
            for name in expected_types
            if name not in actual_types and name not in optional_cols
        ]
        for name, data_type in actual_types.items():
            if name not in expected_types:
                errors.append(f"{name} is not in the table")
            elif data_type != expected_types[name]:
                errors.append(
                    f"{name} is {data_type} instead of {expected_types[name]}"
                )
        if errors:
            raise SchemaMismatchError("; ".join(errors))


def refresh_after_writes(spark: SparkSession, folder: str, table_name: str) -> None:
    """Register a catalog table to be refreshed whenever this application writes to the data in ``folder``."""
    _sql_names.setdefault(spark.sparkContext, {}).setdefault(
        storage.qualify_path(spark, folder), set()
    ).add((spark, table_name))


class Table:
    """A table stored at ``path``. Its data is in ``path/data``, which any Parquet reader can open.

    ``partition_by`` and ``generated`` apply only at creation; an existing table keeps its stored definition.

    With ``rebalance``, rows are shuffled before writing, so that each partition gets few files and a
    very large one is still written in parallel. Disable it when each task writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        generated: Sequence[GeneratedColumn] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self._definition_path = f"{self.path}/definition.json"
        self._partition_by = tuple(partition_by)
        self._generated = tuple(generated)
        self._rebalance = rebalance
        self._definition: TableDefinition | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._definition is not None or storage.exists(
            self.spark, self._definition_path
        )

    @property
    def definition(self) -> TableDefinition:
        """The stored definition. Raises ``FileNotFoundError`` if the table has not been created."""
        if self._definition is None:
            if not self.exists():
                raise FileNotFoundError(f"there is no table at {self.path}")
            self._definition = TableDefinition.from_json(
                storage.read_text(self.spark, self._definition_path)
            )
        return self._definition

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table with ``schema`` plus the generated columns. Return False if it already exists."""
        if self.exists():
            return False
        fields = {field.name: field for field in schema.toNullable()}
        for column in self._generated:
            fields[column.name] = StructField(
                column.name, DataType.fromDDL(column.data_type)
            )
        missing_cols = [name for name in self._partition_by if name not in fields]
        if missing_cols:
            raise SchemaMismatchError(
                f"the partition columns {missing_cols} are missing"
            )
        definition = TableDefinition(
            StructType(list(fields.values())), self._partition_by, self._generated
        )
        storage.create_file(
            self.spark, self._definition_path, definition.to_json().encode()
        )
        self._definition = definition
        return True

    def read(self) -> DataFrame:
        """Read all rows with the declared types and column order, even if there are no data files yet."""
        return self.read_folders(
            [self.data_path] if storage.exists(self.spark, self.data_path) else []
        )

    def partitions(
        self, partition_col: str, where: PartitionFilter | None = None
    ) -> list[Partition]:
        """List the partitions at the level of ``partition_col``, with their own and their parents' partition values.

        Only partitions matching ``where`` are listed.
        """
        where = where or {}
        if not self.exists() or not all(where.values()):
            return []
        partition_cols = self.definition.partition_by[
            : self.definition.partition_by.index(partition_col) + 1
        ]
        pattern = "/".join(
            [
                storage.escape_glob(self.data_path),
                *(_partition_glob(name, where.get(name)) for name in partition_cols),
            ]
        )
        candidates = (
            Partition.of(folder, partition_cols)
            for folder in storage.list_folders(self.spark, pattern)
        )
        return [
            p
            for p in candidates
            if all(p.values[column] in values for column, values in where.items())
        ]

    def partition_values(
        self, partition_col: str, where: PartitionFilter | None = None
    ) -> set[PartitionValue]:
        """Return a partition column's distinct values from the directory names. May include empty partitions."""
        return {
            partition.values[partition_col]
            for partition in self.partitions(partition_col, where)
        }

    def read_partitions(
        self, partition_col: str, values: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the partitions with the given values. Unlike a filter, this avoids listing files in other partitions."""
        return self.read_folders(
            [
                partition.folder
                for partition in self.partitions(partition_col, {partition_col: values})
            ]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read rows from the given table directories."""
        if self.definition.partition_by and self._interrupted_swaps():
            raise InterruptedWriteError(
                f"a write to {self.path} is half done; if its job has died, run it again"
            )
        return self._scan(self.data_path, folders)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and conform it to the table schema, creating or recovering the table if needed."""
        self.create_if_absent(df.schema)
        self.definition.check(df.schema)
        self.recover()
        return self._in_column_order(with_generated(df, self.definition.generated))

    def append(self, df: DataFrame) -> None:
        """Append rows. For idempotent writes, use a :class:`~zoneflow.tables.loads.LoadTable`."""
        self._writer(self.conform(df)).mode("append").parquet(self.data_path)
        self._refresh_names()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table.

        Existing rows are deleted only after all new rows are written, so ``df`` may read from this table, and a failure
        computing it leaves the table unchanged. Without partitions to swap in, the new rows are staged and written twice.
        """
        df = self.conform(df)
        if self.definition.partition_by:
            self._supersede(df, {})
        elif storage.exists(self.spark, self.data_path):
            with scratch.staged(df, "overwrite") as staged_df:
                self._write_over(staged_df, self.data_path)
        else:
            self._write_over(df, self.data_path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits them only after every task has succeeded, so ``df`` may read from this table,
        and a failed job leaves the table unchanged.
        """
        df = self.conform(df)
        if not self.definition.partition_by:
            raise ValueError(f"the table at {self.path} has no partitions to replace")
        self._swap_in(df)

    def clear(self, partition: Partition) -> None:
        """Truncate a partition returned by :meth:`partitions`."""
        self._write_over(self._scan(self.data_path, []), partition.folder)

    def without_rebalance(self, spark: SparkSession | None = None) -> Table:
        """Return this table with rebalancing disabled, for pre-partitioned data. ``spark`` overrides the session."""
        return Table(spark or self.spark, self.path, rebalance=False)

    def recover(self) -> None:
        """Complete a write that was interrupted while Spark was committing its partitions one at a time.

        The table is unreadable until recovered. Every write calls this first, so only a job that reads the
        table before writing to it needs to call it explicitly.
        """
        for staging_dir in self._interrupted_swaps():
            if uncommitted_dirs := storage.list_folders(
                self.spark, f"{staging_dir}/*=*"
            ):
                self._swap_in(self._scan(staging_dir, uncommitted_dirs))
            storage.create_file(self.spark, f"{staging_dir}/{_RECOVERED_MARKER}", b"")

    def _swap_in(self, df: DataFrame) -> None:
        options = {"partitionOverwriteMode": "dynamic", **SUCCESS_MARKER_OPTIONS}
        self._writer(df).options(**options).mode("overwrite").parquet(self.data_path)
        self._refresh_names()

    def _supersede(self, df: DataFrame, where: PartitionFilter) -> None:
        """Overwrite the partitions in ``df``, then truncate those matching ``where`` that received no new rows."""
        partition_cols = self.definition.partition_by
        folders = [
            partition.folder for partition in self.partitions(partition_cols[-1], where)
        ]
        old_files = {
            folder: storage.find_last_match(
                self.spark, f"{storage.escape_glob(folder)}/[^._]*"
            )
            for folder in folders
        }
        self._swap_in(df)
        stale_dirs = {
            folder
            for folder, file in old_files.items()
            if file and storage.exists(self.spark, file)
        }
        if not stale_dirs:
            return
        # Each truncation runs a Spark job, so truncate the parent directory when none of its partitions are retained.
        retained_dirs = {
            partition.folder for partition in self.partitions(partition_cols[-1], where)
        } - stale_dirs
        for levels_up in range(len(partition_cols) - 1, -1, -1):
            retained_prefixes = {
                folder.rsplit("/", levels_up)[0] for folder in retained_dirs
            }
            for prefix in {
                folder.rsplit("/", levels_up)[0] for folder in stale_dirs
            } - retained_prefixes:
                self.clear(
                    Partition.of(
                        prefix, partition_cols[: len(partition_cols) - levels_up]
                    )
                )
            stale_dirs = {
                folder
                for folder in stale_dirs
                if folder.rsplit("/", levels_up)[0] in retained_prefixes
            }

    def _write_over(self, df: DataFrame, folder: str) -> None:
        """Run a static overwrite, which clears the directory before ``df`` is computed."""
        self._writer(df).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(folder)
        self._refresh_names()

    def _refresh_names(self) -> None:
        tables_by_path = _sql_names.get(self.spark.sparkContext)
        for session, table_name in (
            tables_by_path.get(storage.qualify_path(self.spark, self.data_path), ())
            if tables_by_path
            else ()
        ):
            if session.catalog.tableExists(table_name):
                session.catalog.refreshTable(table_name)

    def _interrupted_swaps(self) -> list[str]:
        """List the staging directories of writes whose tasks all succeeded but whose commit did not finish."""
        return [
            staging_dir
            for staging_dir in storage.list_folders(
                self.spark, f"{self.data_path}/.spark-staging-*"
            )
            if storage.exists(self.spark, f"{staging_dir}/_SUCCESS")
            and not storage.exists(self.spark, f"{staging_dir}/{_RECOVERED_MARKER}")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_by = [
            name for name in self.definition.partition_by if name in df.columns
        ]
        if partition_by and self._rebalance:
            df = df.hint("rebalance", *partition_by)
        return df.write.partitionBy(partition_by)

    def _scan(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.definition.schema)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins and unions with it.
        df = (
            reader.option("basePath", base_path).parquet(*folders)
            if folders
            else reader.parquet().limit(0)
        )
        return self._in_column_order(df)

    def _in_column_order(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quote_name, self.definition.schema.names))


def _partition_glob(
    partition_col: str, values: Collection[PartitionValue] | None
) -> str:
    """Build a glob for a column's partition directories, listing ``values`` explicitly unless Spark would escape the names."""
    if values is None or not all(
        re.fullmatch(r"[A-Za-z0-9._-]+", text or _NULL_PARTITION_NAME)
        for text in (partition_col, *values)
    ):
        return "*=*"
    return (
        "{"
        + ",".join(
            sorted(
                {f"{partition_col}={value or _NULL_PARTITION_NAME}" for value in values}
            )
        )
        + "}"
    )
