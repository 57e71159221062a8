"""Audit trail for people: a bronze table with a change feed, and a silver table that stores those changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zoneflow import scratch
from zoneflow.operators.chain import Step
from zoneflow.people.updates import PERSON_FIELDS, build_merge_source
from zoneflow.plans.change_load import append_changes
from zoneflow.tables.cursors import Cursor, CursorKey
from zoneflow.tables.feed import MIN_COMMIT_TIMESTAMP
from zoneflow.tables.keyed import KeyedTable, RangePartitionedTable
from zoneflow.tables.loads import LoadTable
from zoneflow.zones import Zones

AUDITED_PEOPLE = "people_current"
AUDIT_TRAIL = "people_audit"

PERSON_COLUMNS = ["id", *PERSON_FIELDS]


def get_audited_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the audited bronze table, which has one row per person."""
    return RangePartitionedTable(spark, f"{zones.bronze}/{AUDITED_PEOPLE}", ["id"])


def store_audited(people: DataFrame, zones: Zones) -> int:
    """Enable the change feed, overwrite the table with ``people``, and return the table version."""
    table = get_audited_table(people.sparkSession, zones)
    table.publish_changes()
    table.overwrite(people.select(*PERSON_COLUMNS))
    return table.changes.last_version()


def merge_audited(updates: DataFrame, zones: Zones) -> int:
    """Merge the latest update for each id into the audited table and return the resulting version.

    Matched rows take all values from the update, including nulls. Updates with a null id are inserted.
    """
    table = get_audited_table(updates.sparkSession, zones)
    assignments = {name: f"source.{name}" for name in PERSON_COLUMNS}
    with scratch.staged(build_merge_source(updates), "updates") as source:
        table.merge(source, assignments, assignments)
    return table.changes.last_version()


def extend_audit_trail(
    spark: SparkSession, zones: Zones, steps: Sequence[Step] = ()
) -> LoadTable:
    """Apply ``steps`` to the changes since the last run and append them to silver. Reruns are idempotent."""
    audit_trail = LoadTable(spark, f"{zones.silver}/{AUDIT_TRAIL}")
    cursor = Cursor(
        zones.cursors(spark),
        CursorKey(AUDITED_PEOPLE, AUDIT_TRAIL, "silver"),
        MIN_COMMIT_TIMESTAMP,
    )
    append_changes(get_audited_table(spark, zones).changes, steps, audit_trail, cursor)
    return audit_trail
