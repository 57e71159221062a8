"""Document-level statistics for text quality filtering, for any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneflow.llm.batches import (
    DictionaryEncodedParts,
    get_bytes_and_offsets,
    iter_text_slices,
    run_start_mask,
)

BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "newline": b"\n",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_~\\",
    "markup": b"|<>[]{}/",
    "non_ascii": bytes(range(128, 256)),
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20
STATISTICS = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "n_bytes",
    "byte_entropy",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "word_concentration",
    "words_per_line",
    "distinct_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null and empty texts yield all zeros."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS)), np.float32),
            *(
                _compute_batch_statistics(texts[chunk])
                for chunk in iter_text_slices(texts)
            ),
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_freqs = byte_counts / np.maximum(n_bytes, 1)[:, None]
    words = DictionaryEncodedParts.words(texts)
    lines = DictionaryEncodedParts.between(texts, "\n")
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    columns = [
        *(
            byte_freqs[:, list(byte_class)].sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ),
        n_bytes,
        -(
            byte_freqs
            * np.log2(byte_freqs, where=byte_freqs > 0, out=np.zeros_like(byte_freqs))
        ).sum(axis=1),
        _mean_per_text(words, word_lengths),
        _mean_per_text(words, word_lengths <= SHORT_WORD_BYTES),
        _mean_per_text(words, word_lengths >= LONG_WORD_BYTES),
        _mean_per_text(words, ~run_start_mask(_pack_text_code_keys(words))),
        *_compute_diversity(words),
        words.counts / np.maximum(lines.counts, 1),
        _compute_diversity(lines)[0],
    ]
    return np.column_stack(columns).astype(np.float32)


def _mean_per_text(parts: DictionaryEncodedParts, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(parts.counts))
    has_parts = parts.counts > 0
    totals[has_parts] = np.add.reduceat(
        values, parts.offsets[:-1][has_parts], dtype=np.int64
    )
    return totals / np.maximum(parts.counts, 1)


def _pack_text_code_keys(parts: DictionaryEncodedParts) -> np.ndarray:
    return np.repeat(np.arange(len(parts.counts)) << 32, parts.counts) | parts.codes


def _compute_diversity(parts: DictionaryEncodedParts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of distinct parts and Simpson index (the probability that two random parts match)."""
    keys, key_counts = np.unique(_pack_text_code_keys(parts), return_counts=True)
    n_distinct = np.bincount(keys >> 32, minlength=len(parts.counts))
    n_equal_pairs = np.bincount(
        keys >> 32, key_counts * (key_counts - 1), len(parts.counts)
    )
    return n_distinct / np.maximum(parts.counts, 1), n_equal_pairs / np.maximum(
        parts.counts * (parts.counts - 1), 1
    )
