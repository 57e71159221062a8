"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is an OR of alternatives, each a set of trigrams that must all occur. It may produce false positives,
but never false negatives. Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as regex_syntax

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
MAX_ALTERNATIVES = 32
MAX_CLASS_SIZE = 6

# Patterns run on Java's regex engine, which interprets these differently from Python's parser: class intersections,
# nested classes, Unicode and comment flags, vertical whitespace and octal escapes.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"&&|\[\^?\]|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z]*[uUx]|\\[v0]"
)
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


def build_trigram_query(pattern: str) -> Query:
    """Return the query for a pattern, or ``MATCH_ALL`` if it has no required trigrams or uses unsupported syntax."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_to_query(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _sequence_to_query(items: Iterable[tuple]) -> Query:
    query, prefixes = MATCH_ALL, {""}
    for item in items:
        strings = _expand_item(*item)
        if concatenated := _cross_concat(prefixes, strings):
            prefixes = concatenated
        else:
            query = _and_query(
                _and_query(query, _strings_to_query(prefixes)),
                MATCH_ALL if strings else _open_item_to_query(*item),
            )
            prefixes = strings or {""}
    return _and_query(query, _strings_to_query(prefixes))


def _open_item_to_query(opcode: object, value: tuple) -> Query:
    """Build the query for an item that matches too many strings to enumerate."""
    if opcode.name == "BRANCH":
        return _or_query(
            trigrams for branch in value[-1] for trigrams in _sequence_to_query(branch)
        )
    if opcode.name == "SUBPATTERN" or opcode.name in _REPEAT_OPCODES and value[0] > 0:
        return _sequence_to_query(value[-1])
    return MATCH_ALL


def _expand_item(opcode: object, value: object) -> set[str] | None:
    """Return all strings an item matches, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode.name in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode.name in ("LITERAL", "RANGE"):
        first, last = (value, value) if opcode.name == "LITERAL" else value
        return (
            {chr(code).lower() for code in range(first, last + 1)}
            if last < 128
            else None
        )
    if opcode.name == "IN":
        return _union([_expand_item(*member) for member in value], MAX_CLASS_SIZE)
    if opcode.name == "BRANCH":
        return _union(
            [_expand_sequence(branch) for branch in value[-1]], MAX_ALTERNATIVES
        )
    if opcode.name == "SUBPATTERN":
        return _expand_sequence(value[-1])
    if opcode.name in _REPEAT_OPCODES and value[1] <= MAX_CLASS_SIZE:
        min_count, max_count, items = value
        return _union(
            [
                _expand_sequence(list(items) * n)
                for n in range(min_count, max_count + 1)
            ],
            MAX_ALTERNATIVES,
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for item in items:
        strings = _cross_concat(strings, _expand_item(*item))
    return strings


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= MAX_ALTERNATIVES:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union(string_sets: list[set[str] | None], limit: int) -> set[str] | None:
    strings = set().union(*string_sets) if all(string_sets) else set()
    return strings if 0 < len(strings) <= limit else None


def _strings_to_query(strings: set[str]) -> Query:
    return _or_query(
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    )


def _or_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Return the disjunction of the alternatives, dropping any that is a strict superset of another."""
    distinct = set(alternatives)
    return frozenset(
        trigrams
        for trigrams in distinct
        if not any(other < trigrams for other in distinct)
    )


def _and_query(left: Query, right: Query) -> Query:
    """Return the conjunction of two queries, or just ``left`` if the result would be too large."""
    if len(left) > 1 and len(left) * len(right) > MAX_ALTERNATIVES:
        return left
    return _or_query(
        left_trigrams | right_trigrams
        for left_trigrams in left
        for right_trigrams in right
    )
