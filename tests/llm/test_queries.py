"""Check the built-in queries on the sample tables against reference SQL, brute-force results or invariants."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.llm import test_repeats, test_secrets
from tests.llm.test_packing import get_sequence_lengths
from zoneflow.datasets import dataset_path
from zoneflow.llm import expected_sql, queries
from zoneflow.llm.datasets import read_table


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        to_sorted_rows(
            pq.read_table(
                dataset_path(sample_dir, "documents"), columns=["doc_id", "text"]
            )
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(dataset_path(sample_dir, name)))
        expected = pa.table(
            connection.sql(getattr(expected_sql, query.__name__.upper()))
        )
    assert_tables_equal(query(spark, sample_dir), expected)


def test_document_shards(spark, sample_dir, texts):
    shards = queries.document_shards(spark, sample_dir)
    assert_no_python_udfs(shards)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(shards.select("doc_id", "size", "text_crc32"), expected)
    assignments = set(to_sorted_rows(shards.select("shard", "grown_shard")))
    assert {old for old, _ in assignments} == set(range(40)) and all(
        new in (old, 40) for old, new in assignments
    )


def test_quality_predictions_are_accurate_on_held_out_labels(spark, sample_dir):
    scores = (
        queries.quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    is_correct = [row.predicted == row.quality for row in scores if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, texts):
    mix = queries.source_mix(spark, sample_dir)
    sources = (
        mix.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.expr("max(taken - 2 * size)"))
        .collect()
    )
    n_words = sum(len(text.split()) for text in texts.values())
    assert sum(target for _, target, *_ in sources) == pytest.approx(1.5 * n_words)
    assert all(
        sampled == pytest.approx(target, rel=0.01) and excess <= 0
        for _, target, sampled, excess in sources
    )


def test_packed_pieces_use_near_optimal_sequence_count(spark, sample_dir):
    sequence_lengths = get_sequence_lengths(queries.packed_pieces(spark, sample_dir))
    assert (
        sequence_lengths[-1] == 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
    )


def test_secret_spans(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        secrets = test_secrets.brute_force_secret_spans(text)
        counts = Counter(span[2] for span in secrets)
        serialized = ",".join("{2}:{0}:{1}".format(*span) for span in secrets)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized.encode()),
                serialized,
            )
        )
    spans = queries.secret_spans(spark, sample_dir)
    assert_no_python_udfs(spans)
    assert_rows_equal(spans, expected)


def test_repeated_passages(spark, sample_dir, texts, without_broadcasts):
    reference = test_repeats.brute_force_repeated_spans(list(texts.values()), 400)
    expected = []
    for doc_id, text in texts.items():
        (spans, cleaned_bytes), n_bytes = reference[text], len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(cleaned_bytes),
                len(spans),
                sha256(cleaned_bytes),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
