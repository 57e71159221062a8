"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.boosting import BoostedTrees
from zoneflow.llm.datasets import read_table
from zoneflow.llm.packing import pack_pieces
from zoneflow.llm.quality import train_quality_model
from zoneflow.llm.tokens import tokenize_into_pieces

N_SHARDS = 40
N_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS, MAX_EPOCHS = 1.5, 2.0
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_LENGTH = 2048


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout fold."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and assign each piece a sequence and offset, replacing its token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_ID, by_words=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
