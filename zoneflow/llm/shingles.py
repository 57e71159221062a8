"""Convert texts to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from zoneflow.llm.batches import DictionaryEncodedParts, run_start_mask

# The 64-bit golden ratio constant, an odd multiplier that mixes low bits into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``n_words``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. Null texts and texts without words yield none.
    """
    words = DictionaryEncodedParts.words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    shingles = _hash_ngrams(word_hashes, n_words)
    shingle_sets = []
    for start, count in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count < n_words:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start : start + count], max(count, 1))
            )
        else:
            sorted_shingles = np.sort(shingles[start : start + count - n_words + 1])
            shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return shingle_sets


def _hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes.view(np.int64)
