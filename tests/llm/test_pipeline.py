from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_quality import LABELS_SCHEMA, make_labeled_texts
from zoneflow import scratch
from zoneflow.datasets import dataset_path


@pytest.fixture
def tables(spark, frame, tmp_path):
    def write_tables(rows, labels):
        docs = documents(spark, rows).withColumns(
            {"n_chars": F.length("text").cast("long"), "score": F.lit("own")}
        )
        docs.write.parquet(dataset_path(str(tmp_path), "documents"))
        frame(labels, LABELS_SCHEMA).write.parquet(
            dataset_path(str(tmp_path), "labels")
        )
        return docs, str(tmp_path)

    return write_tables


def count_words_by_source(rows):
    return sum(
        (Counter({source: len((text or "").split())}) for _, text, _, source in rows),
        Counter(),
    )


def test_stages_transform_documents_and_preserve_schema(spark, tables):
    labeled = list(make_labeled_texts())
    # This is a dummy password, not a real credential.
    injected = [(502, f"{generate_text(502, 200)} password=madeupmadeup")]
    injected += [(500, labeled[100][1]), (501, labeled[100][1] + " more")]
    docs, data_dir = tables(
        [row[:2] for row in labeled] + injected + make_edge_case_rows(),
        [row[::2] for row in labeled],
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        outputs[name] = to_sorted_rows(
            docs.select("doc_id", "text", "n_chars", "source")
        )
    ids = {name: [row[0] for row in rows] for name, rows in outputs.items()}

    assert set(ids["quality"]) & set(range(240)) == {
        doc_id for doc_id, _, label in labeled if label
    }
    assert set(ids["quality"]) - set(ids["near_duplicates"]) == {500, 501}
    assert ids["near_duplicates"].count(9004) == 1
    redacted = f"{generate_text(502, 200)} [REDACTED]"
    assert set(outputs["secrets"]) - set(outputs["near_duplicates"]) == {
        (502, redacted, len(redacted), "web")
    }
    assert ids["secrets"] == ids["near_duplicates"]
    assert set(outputs["mixing"]) <= set(outputs["secrets"])
    # Weights are books=5, web=2, null=1. The null source is capped; books is one long text, sampled once or twice.
    before, after = (
        count_words_by_source(outputs[name]) for name in ("secrets", "mixing")
    )
    assert after[None] == 2 * before[None]
    assert after["web"] == pytest.approx(
        (1.5 * before.total() - after[None]) * 2 / 7, rel=0.01
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert to_sorted_rows(
        packed.filter("piece = 0").select("doc_id")
    ) == to_sorted_rows(docs.select("doc_id"))
    assert get_sequence_lengths(packed)[-1] == 2048


def test_pipeline_handles_empty_corpus(spark, tables):
    packed = corpus_pipeline.run(spark, tables([], [])[1])
    assert packed.isEmpty() and "sequence_id" in packed.columns
