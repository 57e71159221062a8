"""Cleaning and parsing of exported strings. Malformed values become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, column, quote_name

BYTE_ORDER_MARK = "\ufeff"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the byte order mark (BOM) that some programs write at the start of a UTF-8 file."""
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def parse_day_first_date_sql(column_name: str) -> str:
    """Return SQL that strictly parses a column as a ``dd-MM-yyyy`` date. Invalid dates become null."""
    identifier = quote_name(column_name)
    pattern = "^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}$"
    iso_date = f"concat_ws('-', substr({identifier}, 7), substr({identifier}, 4, 2), substr({identifier}, 1, 2))"
    return f"CASE WHEN {identifier} RLIKE '{pattern}' THEN try_cast({iso_date} AS DATE) END"


def parse_day_first_date(column_name: str) -> Column:
    """Return :func:`parse_day_first_date_sql` as a column expression."""
    return F.expr(parse_day_first_date_sql(column_name))


def is_localized_decimal(
    text: ColumnOrName, decimal_sep: str = ",", thousands_sep: str = "."
) -> Column:
    """Return whether the trimmed text is a localized number such as ``-1.234,50``.

    Up to twelve integer digits and four decimal places are allowed. Thousands separators are optional but must
    delimit groups of three, so swapped separators, as in ``1,234.50``, are rejected rather than misparsed.
    """
    integer_pattern = rf"(?:[0-9]{{1,12}}|[0-9]{{1,3}}(?:{re.escape(thousands_sep)}[0-9]{{3}}){{1,3}})"
    fraction_pattern = rf"(?:{re.escape(decimal_sep)}[0-9]{{1,4}})?"
    return F.trim(text).rlike(rf"\A-?{integer_pattern}{fraction_pattern}\z")


def parse_localized_decimal(
    text: ColumnOrName, scale: int, decimal_sep: str = ",", thousands_sep: str = "."
) -> Column:
    """Parse text accepted by :func:`is_localized_decimal` as ``DECIMAL(18, scale)``, rounding half away from zero."""
    normalized = F.replace(
        F.replace(F.trim(text), F.lit(thousands_sep)), F.lit(decimal_sep), F.lit(".")
    )
    return F.when(
        is_localized_decimal(text, decimal_sep, thousands_sep),
        normalized.try_cast(f"decimal(18,{scale})"),
    )


def surrogate_key(name: ColumnOrName) -> Column:
    """Hash a name into a deterministic key, so facts and dimensions derive the same key without a join."""
    return F.md5(name)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and collapse repeated spaces."""
    name = column(name)
    # Spark has no NFC normalization function, but it bundles ICU, which keeps the work in the JVM.
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.when(name.isNotNull(), F.regexp_replace(F.lower(nfc_name), " +", " "))
