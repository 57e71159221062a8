"""Tokenize documents with a given tokenizer and split the token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from zoneflow.llm.batches import (
    DictionaryEncodedParts,
    sizes_to_offsets,
    configure_text_batching,
    ranges,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 48 << 20
# Each lookup scans the whole word cache, so lookups use large slices of texts. The tokenizer uses small ones.
LOOKUP_BYTES, ENCODING_BYTES = 4 << 20, 16 << 10


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text yields one piece containing only ``eos_id``. Every row is
    treated as a separate document, even if its id is duplicated or null.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library format, and is sent to the executors. Set
    ``by_words`` if the tokenizer splits on whitespace and discards it: each worker then caches token ids by word.
    """
    configure_text_batching(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], LOOKUP_BYTES):
                texts = batch["text"][chunk].fill_null("")
                encoded = (
                    encoder.encode_by_words(texts)
                    if by_words
                    else encoder.encode(texts)
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk], encoded, max_length, eos_id
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


class _Encoder:
    """A tokenizer with a word cache of up to ``WORD_CACHE_BYTES``.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task, but by default the tokenizer starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [self._ids[:0]]
        for chunk in iter_text_slices(texts, ENCODING_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(encoded_chunks)

    def encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words = DictionaryEncodedParts.words(texts.cast(pa.string()))
        cached_codes = pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays([self._ids, self.encode(new_words)])
        if self._words.nbytes + token_ids.nbytes < WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        ids_per_word = token_ids.take(cache_indices).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    return _Encoder(definition)


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(
        encoded.values.to_numpy().astype(ID_TYPE, copy=False), offsets[1:], eos_id
    )
    n_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-n_tokens // max_length)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] - piece_idx * max_length, max_length)
    buffers = [
        None,
        pa.py_buffer((sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
