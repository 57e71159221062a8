"""Build slowly changing dimension (SCD Type 2) history with a validity period for each row version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.times import floor_timestamp
from zoneflow.operators.hot_keys import MAX_ROWS_PER_KEY, transform_by_key_size
from zoneflow.operators.keyed import latest_per_key
from zoneflow.operators.ordered import with_previous, with_running_total

BLOCK_SECONDS = 60


def build_version_history(
    records: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    arrival_column: str,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Build SCD Type 2 history per key, adding ``version_no`` and ``valid_to`` to each version.

    Each record has a ``valid_from``, where null means no lower bound. Records with the same key and ``valid_from``
    are deduplicated, keeping the one with the highest ``arrival_column``. A record whose ``tracked_columns`` match
    the previous record's does not create a new version.
    """
    values = F.struct(*tracked_columns)
    has_changed = ~values.eqNullSafe(F.col("previous"))

    def build_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key).orderBy("valid_from", arrival_column)
        valid_from = F.struct("valid_from")
        deduplicated = df.withColumn(
            "_superseded", valid_from.eqNullSafe(F.lead(valid_from).over(window))
        ).filter("NOT _superseded")
        versions = deduplicated.withColumn(
            "previous", F.lag(values).over(window)
        ).filter(has_changed)
        version_columns = {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
        return select_history_columns(versions.withColumns(version_columns))

    def build_with_time_blocks(df: DataFrame) -> DataFrame:
        block = floor_timestamp("valid_from", BLOCK_SECONDS)
        deduplicated = latest_per_key(df, [*key, "valid_from"], [arrival_column])
        versions = with_previous(
            deduplicated, key, block, ["valid_from"], tracked_columns, keep=has_changed
        ).drop("previous")
        versions = scratch.materialize(versions, "versions")
        numbered = with_running_total(
            versions, key, block, ["valid_from"], F.lit(1), "version_no"
        )
        with_next_version = with_previous(
            numbered, key, block, [F.desc_nulls_last("valid_from")], ["valid_from"]
        )
        return select_history_columns(
            with_next_version.withColumn("valid_to", F.col("previous.valid_from"))
        )

    def select_history_columns(versions: DataFrame) -> DataFrame:
        return versions.select(
            *key,
            F.col("version_no").cast("int"),
            *tracked_columns,
            "valid_from",
            "valid_to",
        )

    return transform_by_key_size(
        records, key, build_with_window, build_with_time_blocks, max_rows_per_key
    )
