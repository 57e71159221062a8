"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import ColumnOrName, column
from zoneflow.llm.frames import hash_bucket, unnest_columns, nest_columns
from zoneflow.operators.hot_keys import MAX_ROWS_PER_KEY, transform_by_key_size
from zoneflow.operators.ordered import with_running_total

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key needs about ln(n_shards) jumps. Even with 2**31 shards, no 64-bit key comes near this limit.
MAX_JUMPS = 128
# Approximate total number of blocks used to compute slots, so that no task has to sort a whole shard.
N_BLOCKS = 1 << 15

_LOW_BITS = (1 << 32) - 1
# Spark raises on overflow, so the generator uses 32-bit halves. A signed low half keeps every product within a long.
_MULTIPLIER_LOW = (MULTIPLIER & _LOW_BITS) - (1 << 32)
_MULTIPLIER_HIGH = (MULTIPLIER - _MULTIPLIER_LOW) >> 32


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard id."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def build_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("upcoming"),
        )

    def jump(acc: Column, _: Column) -> Column:
        low = acc.low * _MULTIPLIER_LOW + 1
        high = (
            acc.high * _MULTIPLIER_LOW
            + acc.low * _MULTIPLIER_HIGH
            + F.shiftright(low, 32)
        ).bitwiseAND(_LOW_BITS)
        next_shard = F.floor(
            (acc.upcoming + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        next_state = build_state(
            high, low.bitwiseAND(_LOW_BITS), acc.upcoming, next_shard
        )
        return F.when(acc.upcoming < n_shards, next_state).otherwise(acc)

    zero = F.lit(0).cast("long")
    initial_state = build_state(
        F.shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_BITS), zero, zero
    )
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, MAX_JUMPS)))
    return F.aggregate(jumps, initial_state, jump, lambda acc: acc.shard.cast("int"))


def shard_for_key(key: ColumnOrName, n_shards: int) -> Column:
    """Return the shard id for a key of any type.

    Adding shards moves only a proportional fraction of the keys, and only to the new shards. Keys are hashed as
    strings, so widening an integer column does not change assignments. All null keys map to the same shard.
    """
    return jump_hash(F.xxhash64(column(key).cast("string")), n_shards)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    max_tied_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number per shard in deterministic pseudorandom order.

    Rows with equal or null keys share a shard and get distinct slots. The ``tie_break`` columns determine their
    order and spread a hot key across tasks. Other columns have no effect, even if null. If more than
    ``max_tied_rows`` rows share both key and tie-breakers, they are spread across their shard, whose order then
    depends on the input partitioning.
    """

    def spread_tied_rows(tied_df: DataFrame) -> DataFrame:
        return scratch.materialize(
            tied_df.withColumn("place", F.xxhash64(F.monotonically_increasing_id())),
            "tied-rows",
        )

    sort_key = F.xxhash64(*map(column, [key, *tie_break]))
    keyed_df = nest_columns(
        df, shard=shard_for_key(key, n_shards), place=sort_key, key=key
    )
    keyed_df = transform_by_key_size(
        keyed_df, ["place"], lambda cold_df: cold_df, spread_tied_rows, max_tied_rows
    )
    block = hash_bucket(max(1, N_BLOCKS // n_shards), "place")
    numbered_df = with_running_total(
        keyed_df, ["shard"], block, ["place", "key"], F.lit(1), "slot"
    )
    return unnest_columns(
        numbered_df.withColumn("slot", F.col("slot") - 1), "shard", "slot"
    )


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with ``shard`` and ``new_shard`` columns. Requires no shuffle."""
    shard_columns = {
        "shard": shard_for_key(key, n_shards),
        "new_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write Parquet with one ``shard=N`` partition per non-empty shard. Large shards are split into several files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
