import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from zoneflow.llm.boosting import BoostedTrees, fit_boosted_trees
from zoneflow.llm.quality import drop_low_quality, score_quality, train_quality_model
from zoneflow.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def make_labeled_texts():
    """Yield synthetic ``(doc_id, text, label)`` rows, corrupting every third text with all caps or word repetition."""
    for doc_id in range(240):
        text = generate_text(doc_id, 40 + doc_id)
        corrupted = (
            text.upper().replace(" ", "!! ")
            if doc_id % 2
            else " ".join(text.split()[:1] * 60)
        )
        yield doc_id, text if doc_id % 3 else corrupted, int(doc_id % 3 > 0)


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats, null_stats = compute_text_statistics(
        pa.array(["", "Go go go\nstop 12\n\nstop 12", None])
    )
    expected = {
        "n_bytes": 25,
        "upper_share": 1 / 25,
        "digit_share": 4 / 25,
        "mean_word_bytes": 18 / 7,
        "stutter_share": 1 / 7,
        "distinct_word_share": 4 / 7,
        "word_concentration": 6 / 42,
        "distinct_line_share": 2 / 3,
    }
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any() and not null_stats.any()


def test_boosted_trees_learn_interaction_and_predictions_match_tree_traversal():
    samples = np.random.default_rng(1).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)).astype(float)
    model = BoostedTrees.from_json(
        fit_boosted_trees(samples[:2000], labels[:2000], 30, 3).to_json()
    )
    assert ((model.predict(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.predict(samples[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark, frame):
    labeled = list(make_labeled_texts())
    docs = documents(spark, [row[:2] for row in labeled] + make_edge_case_rows())
    edge_case_labels = [(None, 1), (1, None), (2, 0), (4, 1), (12345, 0)]
    labels = frame(
        [(doc_id, label) for doc_id, _, label in labeled[:160]] + edge_case_labels,
        LABELS_SCHEMA,
    )
    model = train_quality_model(docs, labels, max_examples=120)
    scored = score_quality(docs, model)
    assert_columns_preserved(scored, docs, ["score", "predicted"])

    rows = to_sorted_rows(scored.select("doc_id", "score", "predicted"))
    predictions_by_id = {doc_id: prediction for doc_id, *prediction in rows}
    assert all(
        predictions_by_id[doc_id][1] == label for doc_id, _, label in labeled[160:]
    )
    assert len(rows) == len(labeled) + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in rows
    )
    assert predictions_by_id[9000] == predictions_by_id[9001]
    assert to_sorted_rows(drop_low_quality(docs, model)) == to_sorted_rows(
        scored.filter("predicted = 1").drop("score", "predicted")
    )


def test_score_defaults_to_one_half_without_training_examples(spark, frame):
    empty_docs = documents(spark, [])
    model = train_quality_model(empty_docs, frame([], LABELS_SCHEMA))
    assert score_quality(empty_docs, model).isEmpty()
    assert to_sorted_rows(
        score_quality(documents(spark, [(1, "text")]), model).select(
            "score", "predicted"
        )
    ) == [(0.5, 1)]
