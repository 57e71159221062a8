import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from zoneflow.llm.packing import assemble_sequences, best_fit, pack_pieces
from zoneflow.llm.tokens import tokenize_into_pieces


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(packed):
    """Return the sorted sequence lengths, asserting that the pieces in each sequence are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_sorted_rows(packed.select("sequence_id", "offset", "length").fillna(0))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_words):
    edge_case_texts = [
        "It's  DONE\u00a0now,\u2003ΟΔΟΣ e \u0301e\u0301 12<|endoftext|>x <|ENDOFTEXT|>\x1c\x00."
    ]
    edge_case_texts += ["a " * 63, "a " * 64]
    rows = [*make_edge_case_rows(), *enumerate(edge_case_texts)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(64, len(token_ids), 64)))
        expected += [
            (doc_id, index, 64 * index, len(piece), piece.tobytes())
            for index, piece in pieces
        ]
    assert_rows_equal(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_file(name), 64, 0, by_words
        ),
        expected,
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([7, 6, 5, 3, 4, 5, 1], 10) == (
        [0, 1, 2, 0, 1, 2, 6],
        [0, 0, 0, 7, 6, 5, 0],
    )


def test_underfull_bins_are_merged_hierarchically_across_groups(frame):
    rng = random.Random(1)
    lengths = [rng.randint(1, 9) for _ in range(3000)]
    sequence_lengths = get_sequence_lengths(
        pack_pieces(
            frame([(length,) for length in lengths], "length int"),
            2000,
            items_per_group=40,
        )
    )
    assert sum(sequence_lengths) == sum(lengths) and sequence_lengths[-1] <= 2000
    assert len(sequence_lengths) <= 11


def test_unmergeable_bins_are_unchanged(frame):
    assert (
        get_sequence_lengths(
            pack_pieces(frame([(60,)] * 500, "length int"), 100, items_per_group=32)
        )
        == [60] * 500
    )


def test_packs_edge_case_lengths_and_preserves_conflicting_columns(frame):
    lengths = (None, 0, 10, 10, 15, 4, 6)
    pieces = frame(
        [(length, "x", "y") for length in lengths],
        "length int, item string, bin string",
    )
    packed = pack_pieces(pieces, 10)
    assert packed.columns == ["length", "item", "bin", "sequence_id", "offset"]
    assert get_sequence_lengths(packed) == [10, 10, 10, 15]


def test_sequences_round_trip_all_pieces_with_high_utilization(spark):
    docs = documents(
        spark, [(i % 150, generate_text(i % 150, i % 75)) for i in range(200)]
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file(), 128, 0, by_words=True)
    sequences = assemble_sequences(pack_pieces(pieces, 128)).collect()
    unpacked = Counter()
    for sequence in sequences:
        piece_tokens = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(
            (doc_id, ids.tobytes())
            for doc_id, ids in zip(sequence.doc_ids, piece_tokens, strict=True)
        )
    assert unpacked == Counter(to_sorted_rows(pieces.select("doc_id", "ids")))
    assert sum(sum(sequence.lengths) for sequence in sequences) > 0.95 * 128 * len(
        sequences
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), tokenizer_file(), 64, 0, by_words=True
        ),
        64,
    ).isEmpty()
