import re
from pathlib import Path

from tests.llm.corpora import documents
from tests.llm.test_packing import tokenizer_file
from tests.llm.test_quality import LABELS_SCHEMA, make_labeled_texts
from zoneflow import llm


def test_readme_examples_run_end_to_end(spark, frame):
    labeled = list(make_labeled_texts())[:90]
    namespace = {
        "docs": documents(spark, [row[:2] for row in labeled] * 2),
        "labels": frame([row[::2] for row in labeled], LABELS_SCHEMA),
        "tokenizer_file": tokenizer_file(),
    }
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    packed_doc_ids = [
        doc_id
        for sequence in namespace["sequences"].collect()
        for doc_id in sequence.doc_ids
    ]
    assert sorted(packed_doc_ids) == [doc_id for doc_id, _, label in labeled if label]
