"""Column expressions for file names and ``year=YYYY/month=MM/day=DD`` partition paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName
from zoneflow.functions.times import format_timestamp_ntz


def date_partition_path(day: ColumnOrName) -> Column:
    """The folder of a date, such as ``year=2023/month=12/day=05``."""
    return format_timestamp_ntz(day, "year=yyyy/month=MM/day=dd")


def is_in_date_partition(file_path: ColumnOrName) -> Column:
    """Return whether a file is directly inside a date partition. The date itself is not validated."""
    return F.substring_index(file_path, "/", -4).rlike(
        r"\Ayear=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/"
    )


def folder_date(file_path: ColumnOrName) -> Column:
    """Return a file's partition date, or null if it is not directly inside a valid date partition."""
    suffix = F.substring_index(file_path, "/", -4)
    year = suffix.substr(6, 4)
    month = suffix.substr(17, 2)
    day = suffix.substr(24, 2)
    return F.when(
        is_in_date_partition(file_path) & (year != "0000"),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def path_after_host(uri: ColumnOrName, host_suffix: str) -> Column:
    """Extract the path after the storage host in a URI. URIs with other hosts are returned unchanged."""
    return F.substring_index(uri, f"{host_suffix}/", -1)


def zone_relative_path(encoded_uri: ColumnOrName, zone_path: str) -> Column:
    """Return a file's decoded path relative to its zone. Files outside the zone keep their full URI.

    ``encoded_uri`` is percent-encoded, as Spark reports it. ``zone_path`` has no scheme or host.
    """
    # Skip full URL decoding where possible: this runs for every row, and most paths only need spaces decoded.
    partly_decoded = F.replace(encoded_uri, F.lit("%20"), F.lit(" "))
    uri = F.when(
        partly_decoded.contains("%"),
        F.url_decode(F.replace(partly_decoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(partly_decoded)
    return F.regexp_replace(
        uri, rf"\A[^:/]+:(?://[^/]*)?{re.escape(zone_path.rstrip('/'))}/", ""
    )


def window_file_name(
    prefix: Column | str, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Return the payload file name for a window, such as ``prefix_20231020T000000_20231021T000000.json``."""
    bounds = (format_timestamp_ntz(bound, "yyyyMMddTHHmmss") for bound in (start, end))
    return F.concat(F.concat_ws("_", F.lit(prefix), *bounds), F.lit(".json"))
