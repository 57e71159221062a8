"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input columns of the
same name and pass all others through, regardless of name. Empty input produces an empty result with the usual
schema. Inputs are evaluated more than once, so they must not change between reads.
"""
