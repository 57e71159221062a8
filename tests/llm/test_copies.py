import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from zoneflow.llm.copies import DistinctTexts

ROWS = [
    (doc_id, generate_text(doc_id % 5, 20)) for doc_id in range(20)
] + make_edge_case_rows()


def has_text_shuffle(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return bool(re.search(r"\) Exchange\nInput .*\b(text|row)#", plan))


@pytest.mark.parametrize(
    ("bucket_bytes", "is_bucketed"), [(1 << 20, True), (1000, False)]
)
def test_large_corpus_uses_bucketed_join_unless_a_row_exceeds_bucket_size(
    spark, without_broadcasts, monkeypatch, bucket_bytes, is_bucketed
):
    monkeypatch.setattr("zoneflow.llm.copies.BUCKET_BYTES", bucket_bytes)
    texts = [row[1] or "" for row in ROWS]
    corpus = DistinctTexts(documents(spark, ROWS))

    distinct_df = corpus.first_copies().select("text")
    assert_rows_equal(distinct_df, [(text,) for text in set(texts)])
    duplicates_df = corpus.classes.filter("n_copies > 1").select("digest", "n_copies")
    joined_df = corpus.with_findings(duplicates_df, corpus.n_texts).select(
        "text", "n_copies"
    )
    assert_rows_equal(
        joined_df,
        [
            (text, texts.count(text) if texts.count(text) > 1 else None)
            for text in texts
        ],
    )
    assert [has_text_shuffle(df.select("*")) for df in (distinct_df, joined_df)] == [
        not is_bucketed
    ] * 2
