import hashlib

import numpy as np
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows
from zoneflow.llm.fingerprints import (
    N_LANES,
    fingerprint,
    group_fingerprints,
    estimate_similarity,
    to_hex,
    subtract_fingerprints,
    add_fingerprints,
)


def brute_force_fingerprint(text):
    """Compute the reference fingerprint by summing per-paragraph hash vectors, and return it as a hex string."""
    lanes = np.zeros(N_LANES, int)
    for paragraph in filter(None, (text or "").split("\n")):
        vector = np.frombuffer(
            hashlib.shake_128(paragraph.encode()).digest(N_LANES), np.int8
        )
        lanes += np.where(vector == -128, 0, vector)
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def lines(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    rows = [*make_edge_case_rows(), (1, lines(range(9000)))]
    result = documents(spark, rows).select("doc_id", to_hex(fingerprint("text")))
    assert_rows_equal(
        result, [(row[0], brute_force_fingerprint(row[1])) for row in rows]
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    docs = documents(
        spark, list(enumerate(["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "abb"]))
    )
    groups = docs.groupBy(fingerprint("text")).agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    assert_rows_equal(groups.select("ids"), [([0, 1],), ([2],), ([3],), ([4],)])


def test_fingerprint_updates_incrementally_and_wraps_on_overflow(spark):
    def make_fingerprint(paragraph_ids):
        return fingerprint(F.lit(lines(paragraph_ids)))

    updated = add_fingerprints(
        subtract_fingerprints(make_fingerprint([1, 2, 2, 3]), make_fingerprint([2, 3])),
        make_fingerprint([4]),
    )
    int_max, one = F.lit([2**31 - 1]), F.lit([1])
    wrapped = add_fingerprints(int_max, one)
    result = spark.range(1).select(
        updated == make_fingerprint([4, 2, 1]),
        wrapped[0],
        subtract_fingerprints(wrapped, one)[0],
    )
    assert tuple(result.first()) == (True, -(2**31), 2**31 - 1)


def test_estimated_similarity_approximates_paragraph_jaccard(frame):
    pairs = [
        (lines(range(600)), lines(range(n, 600 + n)), (600 - n) / (600 + n))
        for n in (50, 200, 600)
    ]
    pairs += [("a\nb", "b\na", 1.0), (None, "", 1.0), ("a", None, 0.0)]
    pairs_df = frame(pairs, "a string, b string, truth double")
    result = pairs_df.select(
        "truth", estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert all(
        abs(exact - estimate) < 0.12 and (exact == 1) == (estimate == 1)
        for exact, estimate in result.collect()
    )


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    def hash_group(rows):
        return brute_force_fingerprint("\n".join(text or "" for _, text, _ in rows))

    docs = documents(spark, make_edge_case_rows())
    assert to_sorted_rows(group_fingerprints(docs).select(to_hex("fingerprint"))) == [
        (hash_group(make_edge_case_rows()),)
    ]
    expected = [
        (source, hash_group(row for row in make_edge_case_rows() if row[2] == source))
        for source in ("web", "books", None)
    ]
    assert_rows_equal(
        group_fingerprints(docs, ["source"]).select("source", to_hex("fingerprint")),
        expected,
    )
    assert group_fingerprints(documents(spark, []), ["source"]).isEmpty()
