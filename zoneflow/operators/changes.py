"""Operators for change data feeds: table rows tagged with a commit and a change type."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.expressions import all_not_null, column
from zoneflow.functions.times import as_utc
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.ordered import with_running_total

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

CHANGE_COLUMNS = ("commit_version", "commit_timestamp", "change_type")

COPIES_PER_CHUNK = 100_000
COMMITS_PER_BLOCK = 100_000


def is_addition() -> Column:
    """Return whether a change adds a row to the table (an insert or an update postimage)."""
    return F.col("change_type").isin(INSERT, POSTIMAGE)


def weight() -> Column:
    """Return a change's effect on the table's row count: 1 or -1."""
    return F.when(is_addition(), 1).otherwise(-1)


def changes_between(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the changes committed between ``start`` (exclusive) and ``end`` (inclusive).

    The interval is half-open, so consecutive intervals neither skip nor duplicate a commit.
    """
    commit_ts = F.col("commit_timestamp")
    return changes.filter(
        (commit_ts > F.lit(as_utc(start))) & (commit_ts <= F.lit(as_utc(end)))
    )


def write_number(version_column: str, versions_after: Sequence[int]) -> Column:
    """Return the 1-based index of the write that produced the commit in ``version_column``.

    ``versions_after`` holds the table version after each write. A no-op write produces no commit.
    """
    return sum(
        ((column(version_column) > version).cast("int") for version in versions_after),
        F.lit(1),
    )


def compute_net_counts(changes: DataFrame) -> DataFrame:
    """Return each distinct row with more additions than removals, with its net count as ``copies``.

    No primary key is required. Where possible, aggregate over ``copies`` instead of calling :func:`live_rows`.
    """
    net_counts = changes.groupBy(*_data_columns(changes)).agg(
        F.sum(weight()).alias("copies")
    )
    return net_counts.filter(F.col("copies") > 0)


def live_rows(changes: DataFrame) -> DataFrame:
    """Reconstruct the table snapshot from its changes, preserving duplicate rows."""
    return repeat_rows(compute_net_counts(changes), "copies")


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column.

    Rows with more than ``chunk`` copies are first split into chunks and repartitioned to avoid skew.
    """
    count = F.col(count_column)
    chunks = (
        df.filter(count > chunk)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(count_column, F.least(count - F.col("_done"), F.lit(chunk)))
        .drop("_done")
    )
    all_chunks = df.filter(count.between(1, chunk)).unionByName(chunks)
    return all_chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), count))).drop(
        "_copy", count_column
    )


def compare_snapshot_counts(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Count each distinct row in the ``as_of`` snapshot (``copies_then``) and the current one (``copies_now``)."""
    weight_as_of = F.when(
        F.col("commit_timestamp") <= F.lit(as_utc(as_of)), weight()
    ).otherwise(0)
    snapshot_counts = changes.groupBy(*_data_columns(changes)).agg(
        F.greatest(F.sum(weight_as_of), F.lit(0)).alias("copies_then"),
        F.greatest(F.sum(weight()), F.lit(0)).alias("copies_now"),
    )
    return snapshot_counts.filter(
        (F.col("copies_then") > 0) | (F.col("copies_now") > 0)
    )


def compute_upsert_changes(
    target: DataFrame, upserts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the change feed for a series of upserts into a keyed table in a single pass.

    ``upserts`` has the target's columns plus ``commit_version`` (1-based) and ``commit_timestamp``, with at
    most one row per key and commit, which bounds each window partition. A new key emits an insert, a changed
    row emits a preimage and a postimage, and an unchanged row emits nothing.
    """
    row = F.struct(*map(column, target.columns))
    history = upserts.unionByName(target, allowMissingColumns=True).withColumns(
        {
            "_new": row,
            "_old": F.lag(row).over(Window.partitionBy(*key).orderBy("commit_version")),
        }
    )

    def build_change(change_type: str, image_column: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"), F.col(image_column).alias("_image")
        )

    images = F.when(
        F.col("_old").isNull(), F.array(build_change(INSERT, "_new"))
    ).otherwise(
        F.array(build_change(PREIMAGE, "_old"), build_change(POSTIMAGE, "_new"))
    )
    return (
        history.filter(
            F.col("commit_version").isNotNull()
            & ~F.col("_new").eqNullSafe(F.col("_old"))
        )
        .select("commit_version", "commit_timestamp", F.inline(images))
        .select(*CHANGE_COLUMNS, "_image.*")
    )


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between two table versions, with the delta as ``_growth``."""
    combined = old.withColumn("_growth", F.lit(-1)).unionByName(
        new.withColumn("_growth", F.lit(1))
    )
    return (
        combined.groupBy(*map(column, old.columns))
        .agg(F.sum("_growth").alias("_growth"))
        .filter("_growth != 0")
    )


def diff_to_changes(
    differences: DataFrame, key: Sequence[str], inserted: DataFrame | None = None
) -> DataFrame:
    """Assign a ``change_type`` to :func:`row_differences` output. One removal plus one addition for a key is an update.

    Pass rows whose keys are known to be new as ``inserted`` to skip comparison and pairing, avoiding a shuffle.
    """
    delta, is_update = F.col("_growth"), F.lit(False)
    if key:
        is_pair = (F.sum(F.abs(delta)) == 2) & (F.sum(delta) == 0)
        pair_flags = differences.groupBy(*map(column, key)).agg(
            is_pair.alias("_is_pair")
        )
        differences = skew_safe_join(differences, pair_flags, key)
        is_update = F.col("_is_pair") & all_not_null(key)
    addition_type = F.when(is_update, POSTIMAGE).otherwise(INSERT)
    removal_type = F.when(is_update, PREIMAGE).otherwise(DELETE)
    change_exprs = {
        "change_type": F.when(delta > 0, addition_type).otherwise(removal_type),
        "_growth": F.abs(delta),
    }
    changes = differences.withColumns(change_exprs).drop("_is_pair")
    if inserted is not None:
        changes = changes.unionByName(
            inserted.withColumns({"change_type": F.lit(INSERT), "_growth": F.lit(1)})
        )
    return repeat_rows(changes, "_growth")


def summarize_commits(changes: DataFrame, file_column: str) -> DataFrame:
    """Count each commit's inserts, deletes, updates and source files, and compute the resulting table row count."""
    counters = {"n_inserted": INSERT, "n_deleted": DELETE, "n_updated": POSTIMAGE}
    commits = changes.groupBy("commit_version").agg(
        F.max("commit_timestamp").alias("commit_timestamp"),
        *(
            F.count_if(F.col("change_type") == change_type).alias(name)
            for name, change_type in counters.items()
        ),
        F.count_distinct(file_column).alias("n_files"),
        F.sum(weight()).alias("growth"),
    )
    block = F.floor(F.col("commit_version") / COMMITS_PER_BLOCK)
    return with_running_total(
        commits, [], block, ["commit_version"], "growth", "n_rows_after"
    ).drop("growth")


def check_commit_integrity(changes: DataFrame) -> DataFrame:
    """Check each commit for signs of missing change records, which would corrupt any table built from the feed.

    ``n_unbacked`` counts removals with no matching addition up to that commit, and ``n_unpaired`` is
    the number of preimages minus the number of postimages. Both are 0 in a consistent feed.
    """
    data_columns = _data_columns(changes)
    change_type = F.col("change_type")
    row_deltas = changes.groupBy("commit_version", *data_columns).agg(
        F.count("*").alias("n_changes"),
        F.sum(weight()).alias("growth"),
        (
            F.count_if(change_type == PREIMAGE) - F.count_if(change_type == POSTIMAGE)
        ).alias("n_unpaired"),
    )
    # Duplicates are already aggregated, so each window partition has at most one row per commit.
    running_count = F.sum("growth").over(
        Window.partitionBy(*data_columns).orderBy("commit_version")
    )
    row_metrics = row_deltas.withColumn(
        "n_unbacked", F.greatest(F.least(-F.col("growth"), -running_count), F.lit(0))
    )
    counts = (
        F.sum(name).alias(name) for name in ("n_changes", "n_unbacked", "n_unpaired")
    )
    return row_metrics.groupBy("commit_version").agg(*counts)


def _data_columns(changes: DataFrame) -> list[Column]:
    return [column(name) for name in changes.columns if name not in CHANGE_COLUMNS]
