"""Detect and redact credentials with a trigram index, using only Spark built-in functions.

Each rule's regex is compiled to a Boolean trigram query. The index returns the candidate documents, and the regex
runs only on those. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import bind, once
from zoneflow.llm.frames import (
    with_join_hint,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from zoneflow.llm.spans import prefix_scan, replace_spans
from zoneflow.llm.trigram_index import (
    document_key,
    find_matching_documents,
    build_trigram_postings,
    collect_vocabulary,
)
from zoneflow.llm.trigram_query import MATCH_ALL, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose capture ``group`` has fewer than ``min_length``
    characters is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials in published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]+KEY-----",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with all matches in each text, sorted by start offset and then by rule order.

    Each match has ``kind``, ``start`` and ``end`` in code points, and ``start_byte`` and ``end_byte`` in UTF-8
    bytes; end offsets are exclusive. Matches of different rules may overlap. Null and empty texts have no matches.
    Every row is scanned, including duplicates and rows with a null id.

    ``postings`` is a precomputed index of exactly these documents, from :func:`build_trigram_postings`. If it is
    omitted, an index is built for just the trigrams that the rules need.
    """
    queries = {
        str(rule_id): build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    postings = (
        build_trigram_postings(docs, collect_vocabulary(index_queries))
        if postings is None
        else postings
    )
    candidates, n_candidates = scratch.keep_and_count(
        find_matching_documents(postings, index_queries), "candidates"
    )

    rule_matches = []
    for rule_id, rule in enumerate(rules):
        is_candidate = F.array_contains("names", str(rule_id)).eqNullSafe(True) | (
            str(rule_id) not in index_queries
        )
        rule_matches.append(
            F.when(
                is_candidate & F.col("text").rlike(rule.pattern),
                _find_rule_matches(F.col("text"), rule, rule_id),
            )
        )
    sorted_matches = F.sort_array(F.flatten(F.array_compact(F.array(*rule_matches))))
    secrets = F.transform(sorted_matches, lambda match: match.dropFields("rule"))
    keyed_docs = nest_columns(docs, doc_key=document_key(), text=text_or_empty())
    keyed_docs = keyed_docs.join(
        with_join_hint(candidates, n_candidates), "doc_key", "left"
    )
    return unnest_columns(keyed_docs.withColumn("secrets", once(secrets)), "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, filler: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets with ``filler``, merging overlapping and adjacent matches into one replacement.

    The ``n_chars`` column is recomputed if present. Documents without secrets are returned unchanged.
    """
    scanned_docs = find_secrets(nest_columns(docs, doc_id="doc_id", text="text"), rules)
    secrets = F.col("secrets")
    redacted = replace_spans(
        F.col("text").cast("binary"), secrets["start_byte"], secrets["end_byte"], filler
    )
    updated_row = F.col("row").withField("text", redacted.cast("string"))
    if "n_chars" in docs.columns:
        length_type = docs.schema["n_chars"].dataType
        updated_row = bind(
            updated_row,
            lambda row: row.withField("n_chars", F.length(row.text).cast(length_type)),
        )
    return unnest_columns(
        scanned_docs.select(
            once(
                F.when(F.size(secrets) > 0, updated_row).otherwise(F.col("row"))
            ).alias("row")
        )
    )


def _find_rule_matches(text: Column, rule: Rule, rule_id: int) -> Column:
    """Return the spans that match a rule.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def add_end_offsets(parts: Column) -> Column:
        segments = F.transform(
            parts.matches, lambda match, i: F.concat(parts.gaps[i], match)
        )
        ends = [
            prefix_scan(F.transform(segments, size_fn), lambda a, b: a + b)
            for size_fn in (F.length, F.octet_length)
        ]
        zipped = F.arrays_zip(parts.matches, parts.groups, *ends)
        return zipped.cast(
            "array<struct<text string, group string, end int, end_byte int>>"
        )

    def to_span(match: Column) -> Column:
        return F.struct(
            (match.end - F.length(match.text)).alias("start"),
            F.lit(rule_id).alias("rule"),
            match.end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            (match.end_byte - F.octet_length(match.text)).alias("start_byte"),
            match.end_byte.alias("end_byte"),
        )

    parts = F.struct(
        F.split(text, rule.pattern).alias("gaps"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("matches"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("groups"),
    )
    return F.transform(
        F.filter(
            bind(parts, add_end_offsets),
            lambda match: F.length(match.group) >= rule.min_length,
        ),
        to_span,
    )
