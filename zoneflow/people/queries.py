"""Predefined queries on the ``person_lines``, ``people`` and ``people_updates`` datasets in a data directory.

Queries that write tables use a new temporary lake and return the data read back from it.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.datasets import read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.operators.chain import Step
from zoneflow.operators.changes import write_number
from zoneflow.operators.metadata import (
    get_metadata_history,
    set_metadata,
    set_metadata_many,
)
from zoneflow.people import audit, updates
from zoneflow.tables.snapshot import SnapshotTable
from zoneflow.tables.table import Table
from zoneflow.zones import Zones


def people_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the people table and return each row with its merge action."""
    table = updates.get_people_table(spark, Zones.temporary(spark))
    updates.store_people(_read_people(spark, data_dir), table)
    updates.merge_updates(_read_updates(spark, data_dir), table)
    return table.read()


def people_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people table's change feed for the initial load and the subsequent merge."""
    table = updates.get_people_table(spark, Zones.temporary(spark))
    table.publish_changes()
    updates.store_people(_read_people(spark, data_dir), table)
    updates.merge_updates(_read_updates(spark, data_dir), table)
    return table.changes.read().drop("commit_timestamp")


def people_merge_to_silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of an initial load and three merges, appended to after writes 2 and 4."""
    zones = Zones.temporary(spark)
    changed_at = F.col("changed_at")
    write_no = (
        F.when(changed_at < as_utc("2023-12-05"), 2)
        .when(changed_at < as_utc("2023-12-10"), 3)
        .otherwise(4)
    )
    versions = [audit.store_audited(_read_people(spark, data_dir), zones)]

    def add_write_number(changes: DataFrame) -> DataFrame:
        return changes.withColumn("write_no", write_number("commit_version", versions))

    for write_numbers in ([2], [3, 4]):
        for number in write_numbers:
            versions.append(
                audit.merge_audited(
                    _read_updates(spark, data_dir).filter(write_no == number), zones
                )
            )
        audit_trail = audit.extend_audit_trail(spark, zones, [Step(add_write_number)])
    return audit_trail.read().select(
        "write_no", "commit_version", "change_type", *audit.PERSON_COLUMNS
    )


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose updates must be deduplicated before a daily batch can be merged."""
    return updates.find_daily_conflicts(
        _read_people(spark, data_dir), _read_updates(spark, data_dir)
    )


def people_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table with every version of each person and its validity period."""
    table = SnapshotTable(spark, f"{Zones.temporary(spark).silver}/people_history")
    table.overwrite(
        updates.build_person_history(
            _read_people(spark, data_dir), _read_updates(spark, data_dir)
        )
    )
    return table.read()


def column_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set column metadata on the people table in each zone and return the gold table's metadata history."""
    lake_path = scratch.new_scratch_path(spark, "lake")

    def round_trip(zone: str, df: DataFrame) -> DataFrame:
        Table(spark, f"{lake_path}/{zone}/people").overwrite(df)
        return Table(spark, f"{lake_path}/{zone}/people").read()

    people = _read_people(spark, data_dir)
    bronze = round_trip(
        "bronze",
        set_metadata_many(
            people, {name: {"zone": "bronze"} for name in people.columns}
        ),
    )
    annotated_df = set_metadata_many(
        bronze, {"salary": {"zone": "silver", "unit": "DKK"}, "ssn": {"zone": "silver"}}
    )
    silver = round_trip("silver", annotated_df.withColumnRenamed("ssn", "national_id"))
    gold = round_trip("gold", set_metadata(silver, "salary", {"zone": "gold"}))
    metadata_cols = (
        F.try_element_at("entries", F.lit(name)).alias(name)
        for name in ("zone", "unit")
    )
    return get_metadata_history(gold).select(
        "column_name", "depth", *metadata_cols, "n_values"
    )


def change_capture_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of a table loaded with people and then overwritten with their latest updates."""
    table = updates.get_tracked_people_table(spark, Zones.temporary(spark))
    people = _read_people(spark, data_dir)
    table.commit_load(people, "initial", datetime.now(UTC))
    latest_df = updates.latest_updates(_read_updates(spark, data_dir)).select(
        *people.columns
    )
    table.commit_overwrite(latest_df, "latest-updates", datetime.now(UTC))
    return table.changes.read().select("commit_version", "change_type", *people.columns)


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "people")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "people_updates")
