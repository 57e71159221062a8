"""SQL's ``MERGE INTO`` for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.expressions import all_not_null, column, quote_name
from zoneflow.operators.changes import INSERT, POSTIMAGE, PREIMAGE

Expression = Column | str


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row, making the update ambiguous."""


class PreparedMerge(NamedTuple):
    """A validated merge that can produce either the merged target or its row-level changes."""

    joined: DataFrame
    before: Sequence[Column]
    after: Sequence[Column]
    inserted: DataFrame

    def rows(self) -> DataFrame:
        """Return the merged target."""
        return self.joined.select(*self.after).unionByName(self.inserted)

    def changes(self) -> DataFrame:
        """Return inserts and each matched row's preimage and postimage, even if equal, with ``change_type``."""
        images = {PREIMAGE: self.before, POSTIMAGE: self.after}
        pair = F.array(
            *(
                F.struct(*values, F.lit(kind).alias("change_type"))
                for kind, values in images.items()
            )
        )
        updates = self.joined.filter("_matched").select(F.inline(pair))
        return updates.unionByName(
            self.inserted.withColumn("change_type", F.lit(INSERT))
        )


def as_column(value: Expression) -> Column:
    """Parse a SQL expression into a Column, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def merge_into(
    target: DataFrame,
    source: DataFrame,
    on: list[str] | Expression,
    update: Mapping[str, Expression],
    insert: Mapping[str, Expression],
) -> DataFrame:
    """Return the target with matched rows updated and unmatched source rows inserted.

    ``on`` is a list of join keys, or a join condition with an equality predicate for Spark to partition by. The
    condition and the values of both mappings are Columns or SQL expressions over the aliases ``target`` and ``source``.
    Columns missing from ``update`` keep their value, and those missing from ``insert`` are null. As in
    SQL, null keys never match, and an ambiguous match eagerly raises :class:`AmbiguousMergeError`.
    When ``on`` lists join keys and the source has no duplicate keys, that check does not scan the target.

    Uses a left join and an anti join instead of a full outer join, for which Spark could neither broadcast
    a small source nor split a hot key such as null.
    """
    return prepare_merge(target, source, on, update, insert).rows()


def prepare_merge(
    target: DataFrame,
    source: DataFrame,
    on: list[str] | Expression,
    update: Mapping[str, Expression],
    insert: Mapping[str, Expression],
) -> PreparedMerge:
    """Validate and build a merge like :func:`merge_into`, also exposing its row-level changes."""
    unknown_columns = sorted({*update, *insert} - set(target.columns))
    if unknown_columns:
        raise ValueError(f"the target has no columns {unknown_columns}")
    if isinstance(on, list):
        condition = F.expr(
            " AND ".join(
                f"target.{name} = source.{name}" for name in map(quote_name, on)
            )
        )
        n_ambiguous = _count_ambiguous_by_key(target, source, on)
    else:
        condition = as_column(on)
        n_ambiguous = _count_ambiguous(target, source, condition)
    if n_ambiguous:
        raise AmbiguousMergeError(
            f"{n_ambiguous} target rows are matched by more than one source row"
        )

    before_cols, after_cols, insert_cols = [], [], []
    for field in target.schema:
        value = F.col(f"target.{quote_name(field.name)}")
        before_cols.append(value.alias(field.name))
        if field.name in update:
            new_value = as_column(update[field.name]).cast(field.dataType)
            value = F.when(F.col("_matched"), new_value).otherwise(value)
        after_cols.append(value.alias(field.name, metadata=field.metadata))
        insert_cols.append(
            as_column(insert.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
        )

    target = target.alias("target")
    source = source.withColumn("_matched", F.lit(True)).alias("source")
    unmatched = source.join(target, condition, "left_anti")
    return PreparedMerge(
        target.join(source, condition, "left"),
        before_cols,
        after_cols,
        unmatched.select(*insert_cols),
    )


def _count_ambiguous_by_key(
    target: DataFrame, source: DataFrame, key: list[str]
) -> int:
    key_counts = (
        source.filter(all_not_null(key))
        .groupBy(*map(column, key))
        .agg(F.count("*").alias("_n_rows"))
    )
    duplicate_keys = key_counts.filter(F.col("_n_rows") > 1)
    return (
        0
        if duplicate_keys.isEmpty()
        else target.join(duplicate_keys, key, "left_semi").count()
    )


def _count_ambiguous(target: DataFrame, source: DataFrame, condition: Column) -> int:
    target_with_id = target.withColumn(
        "_target_row", F.monotonically_increasing_id()
    ).alias("target")
    match_counts = (
        target_with_id.join(source.alias("source"), condition)
        .groupBy("_target_row")
        .count()
    )
    return match_counts.filter(F.col("count") > 1).count()
