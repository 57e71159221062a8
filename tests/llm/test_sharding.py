import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.corpora import assert_columns_preserved, documents, make_edge_case_rows
from zoneflow.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_across_64_bit_range(frame):
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    shards_df = frame([(key,) for key in keys], "key long").select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert set(shards_df.collect()) == {
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    }


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(spark):
    moved_rows = to_sorted_rows(find_moved_rows(spark.range(41_000), 40, 41, key="id"))
    assert {new_shard for *_, new_shard in moved_rows} == {40}
    assert 900 < len(moved_rows) < 1100


def test_slots_are_contiguous_and_deterministic_with_edge_cases_and_hot_key(spark):
    rows = [
        *make_edge_case_rows(),
        *((i, "same") for i in range(300)),
        *((7, str(i)) for i in range(150)),
    ]
    docs = documents(spark, rows)
    sharded_df = assign_shards(
        docs.withColumn("shard", F.lit("stale")), 4, tie_break=["text"]
    )
    assert_columns_preserved(sharded_df, docs, ["shard", "slot"])
    assignments = to_sorted_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    shard_sizes = Counter(shard for *_, shard, _ in assignments)
    assert len(assignments) == len(rows)
    assert {row[2:] for row in assignments} == {
        (shard, slot) for shard in range(4) for slot in range(shard_sizes[shard])
    }
    assert len({(doc_id, shard) for doc_id, _, shard, _ in assignments}) == len(
        {row[0] for row in rows}
    )
    rerun_df = assign_shards(documents(spark, rows[::-1], 5), 4, tie_break=["text"])
    assert (
        to_sorted_rows(rerun_df.select("doc_id", "text", "shard", "slot"))
        == assignments
    )


def test_heavily_duplicated_row_is_spread_across_its_shard(spark):
    docs = documents(
        spark, [(7, "same")] * 200 + [(i, "other") for i in range(100, 300)]
    )
    assignments = to_sorted_rows(
        assign_shards(docs, 1, tie_break=["text"], max_tied_rows=50).select(
            "slot", "doc_id"
        )
    )
    assert sorted(slot for slot, _ in assignments) == list(range(400))
    duplicate_slots = [slot for slot, doc_id in assignments if doc_id == 7]
    assert (
        len(duplicate_slots) == 200
        and max(duplicate_slots) - min(duplicate_slots) > 300
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_rows(written_df) == to_sorted_rows(
        assign_shards(docs, 3).drop("slot")
    )


def test_assign_shards_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents(spark, []), 0)
