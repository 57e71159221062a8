"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, every document is included once, and a second time with probability 0.4.
The cube method samples the extra copies so that both their word count and document count are 0.4 of the source's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm import cube
from zoneflow.llm.frames import (
    hash_bucket,
    with_join_hint,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.ordered import with_running_total
from zoneflow.session import ship_package

UNITS_PER_BLOCK = 2000
# Relative deviation from a source's target word count that is allowed in order to match its document count.
TOLERANCE = 0.001


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``pattern`` over the sources in code point order, nulls last."""
    ordered = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = scratch.materialize(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "last": F.isnull("source")}
        ),
        "sources",
    )
    ranked = with_running_total(
        sources, [], F.col("part"), ["last", "source"], F.lit(1), "rank"
    )
    weight = F.lit([float(weight) for weight in pattern])[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``total_epochs`` times the total word count is allocated by ``weights``, which has ``(source, weight)``
    rows. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. A source without a weight gets a target of zero.

    A null source is treated as a regular source. Null or empty texts have size 0 and are sampled like any other
    document, unless their whole source has no words. Duplicate rows count as separate documents, and ids may be
    null. The result is deterministic for the given rows and ``seed``, regardless of partitioning.
    """
    if units_per_block < 2 * cube.N_LANDING_UNITS:
        raise ValueError(f"units_per_block must be at least {2 * cube.N_LANDING_UNITS}")
    unit_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    units = docs.groupBy(
        unit_key.alias("unit"), "source", word_count.alias("size")
    ).agg(F.count("*").alias("n_rows"))
    units, n_duplicated_units = scratch.keep_and_count(
        units, "mix-units", F.col("n_rows") > 1
    )
    expected_copies = F.col("n_rows") * F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    )
    sampling_frame = skew_safe_join(
        units,
        _compute_source_targets(units, weights, total_epochs, max_epochs),
        ["source"],
    ).withColumns(
        {
            "whole": F.floor(expected_copies),
            "chance": expected_copies % 1,
            "lot": F.xxhash64("unit", F.lit(seed)),
        }
    )
    sampled = _draw_balanced_sample(sampling_frame, units_per_block)
    scratch.discard(units)

    # Duplicate rows form one sampling unit, whose copies are distributed evenly among them.
    unit_copies = F.col("whole") + F.col("chance").cast("long")
    copies = F.floor(unit_copies / F.col("n_rows")) + (
        F.col("turn") <= unit_copies % F.col("n_rows")
    ).cast("long")
    plan = _number_rows_within_unit(
        nest_columns(docs, unit=unit_key), sampled, n_duplicated_units
    ).withColumn("copies", copies)
    return unnest_columns(plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document as many times as :func:`plan_mix` specifies, with its columns unchanged."""
    nested = nest_columns(docs, doc_id="doc_id", source="source", text="text")
    plan = plan_mix(nested, weights, total_epochs, max_epochs, seed)
    return unnest_columns(
        plan.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _number_rows_within_unit(
    df: DataFrame, units: DataFrame, n_duplicated_units: int
) -> DataFrame:
    """Join each row to its sampling unit and add ``turn``, its 1-based row number within the unit.

    Duplicate rows are numbered in blocks to avoid sending them all to a single task.
    """
    unique_rows = df.join(units.filter("n_rows = 1"), "unit").withColumn(
        "turn", F.lit(1)
    )
    if not n_duplicated_units:
        return unique_rows
    duplicates = df.join(
        with_join_hint(units.filter("n_rows > 1"), n_duplicated_units), "unit"
    )
    duplicates = scratch.materialize(
        duplicates.withColumn("row_no", F.monotonically_increasing_id()), "mix-repeats"
    )
    block = hash_bucket(F.ceil(F.sqrt("n_rows")), "row_no")
    numbered = with_running_total(
        duplicates, ["unit"], block, ["row_no"], F.lit(1), "turn"
    )
    return unique_rows.unionByName(numbered.select(*unique_rows.columns))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_size``, ``n_units`` and ``target`` for each source.

    Uses water-filling: the words allocated per unit of weight increase until no further source reaches its cap.
    """
    source_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.materialize(
        units.groupBy("source")
        .agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        .join(source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "mix-sources",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * float(total_epochs) - _sum_if(
            is_capped, cap
        )
        [next_words_per_weight] = sources.agg(
            F.try_divide(remaining_budget, _sum_if(~is_capped, weight))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                "n_units",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0.0))


def _draw_balanced_sample(units: DataFrame, units_per_block: int) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 using the cube method.

    The flight phase runs on each block of a source. Undecided units are regrouped into fewer blocks for the next
    round, and the landing phase runs once the source is down to a single block.
    """
    ship_package(units.sparkSession)

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("lot")
        sizes = block["size"].to_numpy()
        n_blocks = block["n_blocks"][0].as_py()
        rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, n_blocks])
        probs = block["chance"].to_numpy()
        tolerance = TOLERANCE * block["target"][0].as_py()
        probs = (
            cube.draw(probs, sizes, rng, tolerance)
            if n_blocks == 1
            else cube.run_flight_phase(probs, sizes, rng)
        )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    is_decided = F.col("chance") % 1 == 0
    undecided = units.withColumn("n_blocks", F.ceil(F.col("n_units") / units_per_block))
    decided, n_undecided = [], 1
    while n_undecided:
        blocks = undecided.withColumn("block", hash_bucket(F.col("n_blocks"), "lot"))
        sampled = blocks.groupBy("source", "block").applyInArrow(
            sample_block, blocks.schema
        )
        sampled, n_undecided = scratch.keep_and_count(
            sampled, "mix-flight", ~is_decided
        )
        decided.append(sampled.filter(is_decided))
        next_n_blocks = F.ceil(
            F.col("n_blocks") * cube.N_LANDING_UNITS / units_per_block
        )
        undecided = sampled.filter(~is_decided).withColumn("n_blocks", next_n_blocks)
    return reduce(DataFrame.unionByName, decided)
