import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from zoneflow.llm import anchors
from zoneflow.llm.batches import sizes_to_offsets
from zoneflow.llm.repeats import remove_repeats
from zoneflow.llm.run_length_index import TERMINATOR, RunLengthIndex, build_suffix_array

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("ab", max_size=7), st.integers(1, 9)), max_size=5
).map(lambda parts: "".join(part * count for part, count in parts).encode())
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def brute_force_repeated_spans(texts, min_bytes):
    """Return each text's repeated spans and remaining bytes, computed by counting every sliding window."""
    encoded = {text: (text or "").encode() for text in texts}
    windows = {
        text: [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]
        for text, data in encoded.items()
    }
    counts = Counter(window for text in texts for window in windows[text])
    results = {}
    for text, data in encoded.items():
        is_repeated = np.zeros(len(data), bool)
        for i in (i for i, window in enumerate(windows[text]) if counts[window] > 1):
            is_repeated[i : i + min_bytes] = True
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[text] = (
            list(map(tuple, spans)),
            np.frombuffer(data, np.uint8)[~is_repeated].tobytes(),
        )
    return results


def make_texts_with_repeats(min_bytes):
    """Build rows with repeats near ``min_bytes`` in length, a shared passage, duplicates and self-repeating texts."""
    rng = random.Random(1)
    passage = generate_text(1, min_bytes // 3)
    long_text = generate_text(2, 6000)
    texts = [
        f"{generate_text(100 + seed, 90)}{passage[rng.randrange(9) :]}{generate_text(300 + seed, 90)}"
        for seed in range(70)
    ]
    for length in (min_bytes - 1, min_bytes, min_bytes + 1):
        letters = "".join(rng.choices("ABCDEFGH", k=length))
        texts += [f"<{letters}>", f"({letters})", "0123456789"[length % 10] * length]
    texts += [
        long_text,
        long_text[:20_000] + "!" + long_text[20_000:],
        "ha " * 7000,
        generate_text(3, 200) * 2,
    ]
    texts += (
        [generate_text(4, 200)] * 3
        + ["short"] * 2
        + ["è" + generate_text(5, 99) + "è", "Ĩ" + generate_text(5, 99) + "é"]
    )
    return list(enumerate(texts))


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_TEXT_STRATEGY)
def test_index_round_trips_text_and_computes_matching_statistics(text):
    symbols = np.array([*text, TERMINATOR], np.int16)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: text[i:]
    )

    index = RunLengthIndex.of(symbols)
    bwt = np.repeat(index.heads, index.lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = bwt.argmin()
    restored = []
    for _ in text:
        restored.append(bwt[row := next_row[row]])
    assert bytes(restored) == text

    def is_repeated(start, end):
        return text.find(text[start:end]) != text.rfind(text[start:end])

    expected = [
        sum(is_repeated(start, end) for end in range(start + 1, len(text) + 1))
        for start in range(len(symbols))
    ]
    assert index.matching_statistics(symbols).tolist() == expected


def test_duplicated_text_adds_few_bwt_runs():
    base_index, repeated_index = (
        RunLengthIndex.of(np.array([*generate_text(1, 300).encode() * n, TERMINATOR]))
        for n in (1, 10)
    )
    assert len(repeated_index.heads) <= len(base_index.heads) + 10


@HYPOTHESIS_SETTINGS
@given(st.lists(REPETITIVE_TEXT_STRATEGY, min_size=1, max_size=4), st.integers(8, 16))
def test_anchor_runs_cover_each_window_once_and_detect_all_duplicates(
    texts, anchor_bytes
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "WINDOWS_AT_ONCE", 23)
        runs = list(zip(*anchors.find_anchor_runs(data, offsets, 16, anchor_bytes, 30)))
    covered = [
        (text_index, i)
        for *_, text_index, start, end in runs
        for i in range(start, end)
    ]
    assert covered == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 15)
    ]
    anchor_by_window = {}
    for anchor, may_repeat, text_index, start, end in runs:
        windows = [texts[text_index][i : i + 16] for i in range(start, end)]
        assert may_repeat or len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


@pytest.mark.parametrize(
    ("min_bytes", "max_group_bytes"), [(400, 1 << 20), (400, 12_000), (41, 300)]
)
def test_remove_repeats_matches_brute_force_for_any_group_size(
    spark, min_bytes, max_group_bytes
):
    rows = make_texts_with_repeats(min_bytes) + make_edge_case_rows()
    docs = documents(spark, rows)
    cleaned_df = remove_repeats(docs, min_bytes, max_group_bytes)
    assert_columns_preserved(cleaned_df, docs, ["repeats", "kept"])
    expected = brute_force_repeated_spans([row[1] for row in rows], min_bytes)
    actual = cleaned_df.collect()
    assert len(actual) == len(rows)
    assert all(
        ([tuple(span) for span in row.repeats], row.kept) == expected[row.text]
        for row in actual
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
