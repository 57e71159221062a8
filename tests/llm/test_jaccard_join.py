import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from zoneflow.llm.components import label_connected_components
from zoneflow.llm.count_tree import CountTree, find_spanning_edges
from zoneflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, percent=80, n_words=5):
    """Return the expected ``(doc_id, n_shingles, component_id)`` rows using all-pairs Jaccard similarity."""
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(TO_LOWER))
        for row in rows
    ]
    shingles = [
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        - {()}
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(doc_shingles), min(members, default=None))
        for row, doc_shingles, members in zip(rows, shingles, ids)
    ]


def make_near_duplicate_texts():
    """Generate near duplicates around the threshold, a chain, a dense cluster, and texts sharing only boilerplate."""
    rng = random.Random(5)

    def mutate(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        return " ".join(words)

    texts = [
        mutate(generate_text(seed, 20 + 9 * seed), n_edits)
        for seed in range(20)
        for n_edits in range(5)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 104])
        for start in range(0, 290, 10)
    ]
    texts += [mutate(generate_text(51, 150), rng.randrange(6)) for _ in range(90)]
    texts += [
        f"{generate_text(52, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(50)
    ]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f g",
        "One TWO",
        "one\ttwo\n",
        "Él va",
        "él va",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "n_words", "tile_bytes"),
    [(80, 5, 4 << 20), (80, 5, 30_000), (50, 2, 100_000)],
)
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, percent, n_words, tile_bytes
):
    rows = make_near_duplicate_texts() + make_edge_case_rows()
    docs = documents(spark, rows)
    clusters = cluster_near_duplicates(docs, percent / 100, n_words, tile_bytes)
    assert_columns_preserved(clusters, docs, ["n_shingles", "component_id"])
    assert_rows_equal(
        clusters.select("doc_id", "n_shingles", "component_id"),
        brute_force_components(rows, percent, n_words),
    )


def test_deduplication_keeps_one_row_per_cluster(spark, without_broadcasts):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (None, text),
            (5, text),
            (4, text + " more"),
            (6, text.upper()[:50]),
            *make_edge_case_rows(),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [4, 6, 9000, 9001, 9002, 9003, 9004, 9005, 9005, None, None, -3]
    assert_rows_equal(deduplicated.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_count_tree_prunes_only_dissimilar_sets():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.integers(-(2**62), 2**62, 100)) for _ in range(600)]
    sets.append(np.sort(np.concatenate([sets[77][:89], np.arange(11)])))
    assert CountTree(sets).search(600, Fraction(4, 5), np.arange(600)).tolist() == [77]


def test_near_duplicate_cluster_yields_only_spanning_tree_edges():
    sets = [np.append(np.arange(100), 1000 + i) for i in range(300)]
    assert len(list(find_spanning_edges(sets, np.arange(300), Fraction(4, 5)))) == 299


def test_labels_connected_components_in_shuffled_chain_and_star_graphs(frame):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    labels = to_sorted_rows(label_connected_components(frame(edges, "a long, b long")))
    assert dict(labels) == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1100), 2000], 1000),
    }
    assert len(labels) == 399
