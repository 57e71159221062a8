"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def process_available(
    stream: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler(batch, load_id)`` for each micro-batch of data that arrived since the last run.

    A batch replayed after a restart keeps the same load ID. A stream started with a new checkpoint
    gets different IDs, so it cannot overwrite the previous stream's loads.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            _STREAM_ID_PROPERTY
        )
        batch_handler(batch, f"stream-{stream_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
