"""Streaming job for consumption service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import column
from zoneflow.industry.loads import upserted_table
from zoneflow.industry.replies import explode_typed_records, with_items
from zoneflow.sources.http import response_failure_reason
from zoneflow.sources.recorded import RESPONSE_ORDER
from zoneflow.streaming.runner import process_available
from zoneflow.tables.keyed import KeyedTable
from zoneflow.tables.loads import LoadTable
from zoneflow.zones import Zones


def upsert_replies(replies: DataFrame, zones: Zones) -> KeyedTable:
    """Upsert the most recently fetched record for each key, regardless of arrival order.

    Failed or malformed responses are quarantined in a ``bad_replies`` table under the returned table's path.
    """
    spark = replies.sparkSession
    metadata_cols = ["dataset", *RESPONSE_ORDER]
    failure = response_failure_reason(F.col("items").isNotNull())
    bad_response = F.when(
        failure.isNotNull(),
        F.struct(*map(column, replies.columns)).withField("failure", failure),
    )
    parsed = with_items(replies).select(
        *metadata_cols, "items", bad_response.alias("bad_reply")
    )
    table = upserted_table(spark, zones, "industry_consumption_live")
    table.create_if_absent(explode_typed_records(parsed, metadata_cols).schema)
    quarantine_table = LoadTable(spark, f"{table.path}/bad_replies")

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        # The outer explode keeps one row per bad response, which avoids caching the much larger parsed responses.
        with scratch.cached(
            explode_typed_records(batch, [*metadata_cols, "bad_reply"], outer=True)
        ) as exploded:
            quarantine_table.write_load(
                exploded.filter(F.col("bad_reply").isNotNull()).select("bad_reply.*"),
                load_id,
            )
            records = exploded.filter(F.col("record_no").isNotNull()).drop("bad_reply")
            table.upsert(
                records, [*RESPONSE_ORDER, "record_no"], load_id, keep_newer=True
            )

    process_available(
        parsed, zones.stream_checkpoint("industry_consumption"), upsert_batch
    )
    return table
