"""Streaming job for person updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zoneflow.people.updates import UPDATE_ORDER, get_people_table
from zoneflow.streaming.runner import process_available
from zoneflow.tables.keyed import KeyedTable
from zoneflow.zones import Zones


def follow_updates(updates: DataFrame, people: DataFrame, zones: Zones) -> KeyedTable:
    """Upsert each person's latest update into a table seeded from ``people``.

    Rows store their ``changed_at`` and ``update_id``, so a late-arriving update cannot overwrite a
    newer one. Updates without an ID are written to the table's ``rejected`` output.
    """
    table = get_people_table(updates.sparkSession, zones, "people_live")
    table.create_if_absent(updates.schema)
    if not table.has_partitions():
        table.overwrite(people.to(updates.schema.toNullable()))

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        table.upsert(batch, UPDATE_ORDER, load_id, keep_newer=True)

    process_available(updates, zones.stream_checkpoint("people"), upsert_batch)
    return table
