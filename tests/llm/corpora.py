"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.session import small_frame

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "node",
    "digest",
    "label",
    "key",
    "place",
    "unit",
    "item",
    "names",
    "_block",
    "_key",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text averaging about twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiouhlmnrstzéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``(doc_id, text, source)`` rows with nulls, empty and very long texts, and duplicate rows and IDs."""
    return [
        (9000, None, "web"),
        (9001, "", None),
        (9002, " \t\n", "web"),
        (9003, generate_text(9003, 60_000), "books"),
        (9004, generate_text(9004, 90), "web"),
        (9004, generate_text(9004, 90), "web"),
        (9005, generate_text(9005, 80), "web"),
        (9005, generate_text(9006, 80), None),
        (None, generate_text(9007, 70), "web"),
        (None, None, None),
        (-3, "😀 two", "books"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns with conflicting names."""
    docs = small_frame(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return docs.repartition(n_partitions).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(
    result: DataFrame, docs: DataFrame, added_columns: list[str]
) -> None:
    """Assert that the result has the columns of ``docs`` followed by ``added_columns``."""
    assert result.columns == docs.columns + added_columns
