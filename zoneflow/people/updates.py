"""Apply updates, each a complete person record, to the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.times import utc_date
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.operators.history import build_version_history
from zoneflow.operators.keyed import latest_per_key
from zoneflow.tables.changes import TrackedTable
from zoneflow.tables.keyed import KeyedTable, RangePartitionedTable
from zoneflow.zones import Zones

PERSON_FIELDS = [
    "first_name",
    "middle_name",
    "last_name",
    "gender",
    "birth_date",
    "ssn",
    "salary",
]
UPDATE_ORDER = ["changed_at", "update_id"]

BIRTH_YEAR = GeneratedColumn("birth_year", "int", "year(birth_date)")


def get_people_table(
    spark: SparkSession, zones: Zones, name: str = "people"
) -> KeyedTable:
    """Return the silver people table, keyed by ``id``."""
    return RangePartitionedTable(spark, f"{zones.silver}/{name}", ["id"])


def get_tracked_people_table(spark: SparkSession, zones: Zones) -> TrackedTable:
    """Return the change-tracked bronze people table, partitioned by birth year."""
    return TrackedTable(
        spark, f"{zones.bronze}/people", [BIRTH_YEAR.name], [BIRTH_YEAR]
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per non-null id by ``changed_at``, breaking ties by arrival order."""
    return latest_per_key(updates.filter(F.col("id").isNotNull()), ["id"], UPDATE_ORDER)


def build_merge_source(updates: DataFrame) -> DataFrame:
    """Deduplicate a batch for merging, keeping the latest update per id and all updates with a null id."""
    return latest_updates(updates).unionByName(updates.filter(F.col("id").isNull()))


def store_people(people: DataFrame, table: KeyedTable) -> None:
    """Overwrite the table with ``people`` as the baseline for :func:`merge_updates`."""
    table.overwrite(people.withColumn("merge_action", F.lit("kept")))


def merge_updates(updates: DataFrame, table: KeyedTable) -> None:
    """Upsert the latest update per id, setting ``merge_action`` to ``updated`` or ``inserted``.

    Updates with a null id never match, so they are always inserted.
    """
    assignments = {name: f"source.{name}" for name in PERSON_FIELDS}
    with scratch.staged(build_merge_source(updates), "updates") as source:
        table.merge(
            source,
            {**assignments, "merge_action": "'updated'"},
            {**assignments, "merge_action": "'inserted'"},
        )


def find_daily_conflicts(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Find ids with multiple updates in one UTC day and report the effect of merging without deduplication.

    The effect is ``ambiguous_update`` if the id already exists by that day, and ``duplicate_insert`` otherwise.
    """
    variants = (
        updates.filter(F.col("id").isNotNull())
        .groupBy(utc_date("changed_at").alias("batch_day"), "id", *PERSON_FIELDS)
        .agg(
            F.count("*").alias("n_rows"), F.max(F.struct(*UPDATE_ORDER)).alias("latest")
        )
    )
    daily_stats = variants.groupBy("batch_day", "id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.max("latest")["update_id"].alias("winning_update_id"),
    )
    # Skew is bounded: even a hot key has only one row per day at this point.
    sent_before = F.col("batch_day") > F.min("batch_day").over(Window.partitionBy("id"))
    effect = F.when(
        F.col("sent_before") | F.col("stored"), "ambiguous_update"
    ).otherwise("duplicate_insert")
    return (
        daily_stats.withColumn("sent_before", sent_before)
        .filter(F.col("n_rows") > 1)
        .join(people.select("id", F.lit(True).alias("stored")), "id", "left")
        .select(
            "batch_day",
            "id",
            "n_rows",
            "n_variants",
            effect.alias("effect"),
            "winning_update_id",
        )
    )


def build_person_history(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each person's version history in ``changed_at`` order, starting from their existing row, if any."""
    changes = updates.filter(F.col("id").isNotNull()).withColumnRenamed(
        "changed_at", "valid_from"
    )
    return build_version_history(
        changes.unionByName(people, allowMissingColumns=True),
        ["id"],
        PERSON_FIELDS,
        "update_id",
    )
