"""Read CSV files from a landing zone."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch, storage
from zoneflow.functions.expressions import ColumnOrName, column, once, quote_name
from zoneflow.functions.paths import folder_date, is_in_date_partition
from zoneflow.operators.columns import SOURCE_FILE, with_source_file
from zoneflow.session import small_frame
from zoneflow.sources.text_files import (
    with_file_metadata,
    list_hidden_files,
    is_first_line,
    scan_text,
    scan_text_recursive,
)

FOLDER_COLUMNS = ("year", "month", "day")

_DATED_FOLDERS = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"
_DATE_PARTITION_GLOB = "file_path"


@dataclass(frozen=True)
class CsvFormat:
    """The dialect of a CSV export. Whitespace is preserved, and empty fields are null.

    The header is a file's first line, even if it is blank. Other lines are skipped only if they are empty or all
    spaces. Spark's built-in CSV reader differs on both points and would drop lines.
    """

    separator: str = ","
    header: bool = True

    def parse(self, line: ColumnOrName, schema: str) -> Column:
        """Parse a line into a struct, matching fields to ``schema`` (DDL) by position. Backslashes are literal."""
        return F.from_csv(
            line,
            F.lit(schema),
            {"sep": self.separator, "escape": '"', "mode": "PERMISSIVE"},
        )

    def split(self, line: ColumnOrName) -> Column:
        """Split a line with an unknown number of fields into an array. Empty fields are empty strings, not null."""
        line = column(line)
        separator = re.escape(self.separator)
        field_pattern = rf'"((?:[^"]++|"")*+)"{separator}|([^{separator}]*+){separator}'
        # A line never contains a newline, so it is a safe field terminator while stripping quotes.
        delimited = F.regexp_replace(
            F.concat(line, F.lit(self.separator)), field_pattern, "$1$2\n"
        )
        unquoted = F.replace(
            F.regexp_replace(delimited, r"\n\z", ""), F.lit('""'), F.lit('"')
        )
        return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
            F.split(line, separator)
        )


@dataclass(frozen=True)
class PartitionedCsvSource:
    """CSV files partitioned by date under ``<zone>/<folder>/year=YYYY/month=MM/day=DD/``.

    ``schema`` (DDL) is applied by position, ignoring headers: short lines are padded with nulls and
    extra fields are dropped. Without a schema, each file is mapped to ``columns`` by its own header, as in
    :func:`read_by_header`. Every row gets the ``year``, ``month`` and ``day`` partition values, and its file
    path relative to the zone as ``dwh_filename``. ``folder`` may be a glob pattern.
    """

    spark: SparkSession
    zone: str
    folder: str
    schema: str | None = None
    csv_format: CsvFormat = CsvFormat()
    columns: Sequence[str] | None = None

    def read_all(self) -> DataFrame:
        """Read every folder that matches the partition layout, including those with invalid dates."""
        return self.read(self._list(_DATED_FOLDERS))

    def read_partition(self, spec: Mapping[str, str]) -> DataFrame:
        """Read one year, month or day, given a partition spec such as ``{"year": "2023", "month": "12"}``."""
        return self.read(
            self._list(
                "/".join(f"{name}={spec.get(name, '*')}" for name in FOLDER_COLUMNS)
            )
        )

    def folders_between(self, after: date, through: date) -> list[str]:
        """Return the existing partition folders in ``(after, through]``, without listing other months' days."""
        month_starts = {
            _parse_partition_date(f"{month}/day=01")
            for month in self._list("year=*/month=*")
        } - {None}
        months = sorted(
            day for day in month_starts if after.replace(day=1) <= day <= through
        )
        folders = [
            folder
            for day in months
            for folder in self._list(f"year={day.year:04}/month={day.month:02}/day=*")
        ]
        return [
            folder
            for folder in folders
            if (day := _parse_partition_date(folder)) and after < day <= through
        ]

    def folders_of(self, days: Collection[date]) -> list[str]:
        """Return the existing partition folders for the given dates."""
        folders = (
            self.folders_between(min(days) - timedelta(days=1), max(days))
            if days
            else []
        )
        return [folder for folder in folders if _parse_partition_date(folder) in days]

    def files(self, folders: Sequence[str]) -> DataFrame:
        """List the ``dwh_filename`` of each file in the given partition folders without opening any files."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(list(folders))
        )
        hidden = small_frame(
            self.spark, zip(self._hidden_in(folders)), f"{_DATE_PARTITION_GLOB} string"
        )
        files = (
            listing.select(f"_metadata.{_DATE_PARTITION_GLOB}")
            .unionByName(hidden)
            .filter(is_in_date_partition(_DATE_PARTITION_GLOB))
        )
        return with_source_file(files, self.zone, _DATE_PARTITION_GLOB).select(
            SOURCE_FILE
        )

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the given partition folders in a single scan, without listing files in other partitions."""
        return self._rows(
            scan_text(self.spark, folders, self._hidden_in(folders)).filter(
                is_in_date_partition(_DATE_PARTITION_GLOB)
            )
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream all date partitions, including late-arriving files. Hidden files need :meth:`read_hidden`."""
        if self.schema is None:
            raise ValueError("a stream needs a declared schema")
        # By default, Spark skips files over a week older than the newest one, which can affect copied files.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup="true"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        lines = with_file_metadata(
            reader.text(f"{self.zone}/{self.folder}/{_DATED_FOLDERS}")
        )
        return self._rows(lines.filter(folder_date(_DATE_PARTITION_GLOB).isNotNull()))

    def read_hidden(self) -> DataFrame | None:
        """Read the hidden files in date partitions, which :meth:`stream` skips, or return None if there are none."""
        hidden = list_hidden_files(
            self.spark, f"{self.zone}/{self.folder}/{_DATED_FOLDERS}"
        )
        if not hidden:
            return None
        return self._rows(
            scan_text(self.spark, [], hidden).filter(
                folder_date(_DATE_PARTITION_GLOB).isNotNull()
            )
        )

    def _list(self, pattern: str) -> list[str]:
        return storage.list_folders(self.spark, f"{self.zone}/{self.folder}/{pattern}")

    def _hidden_in(self, folders: Sequence[str]) -> list[str]:
        days_by_month: dict[str, list[str]] = {}
        for month, _, day in (
            storage.escape_glob(folder).rpartition("/") for folder in folders
        ):
            days_by_month.setdefault(month, []).append(day)
        patterns = (
            month + "/{" + ",".join(days) + "}" for month, days in days_by_month.items()
        )
        return [
            uri
            for pattern in patterns
            for uri in list_hidden_files(self.spark, pattern)
        ]

    def _rows(self, lines: DataFrame) -> DataFrame:
        if self.schema is None:
            parsed = _parse_by_header(lines, self.csv_format, self.columns)
        else:
            parsed = _filter_data_lines(lines, self.csv_format.header)
            parsed = parsed.withColumn(
                "fields", once(self.csv_format.parse("value", self.schema))
            )
        slices = zip(FOLDER_COLUMNS, (6, 17, 24), (4, 2, 2), strict=True)
        suffix = F.substring_index(_DATE_PARTITION_GLOB, "/", -4)
        partition_cols = (
            suffix.substr(start, length).try_cast("int").alias(name)
            for name, start, length in slices
        )
        return with_source_file(parsed, self.zone, _DATE_PARTITION_GLOB).select(
            "fields.*", *partition_cols, SOURCE_FILE
        )


def read_by_header(
    spark: SparkSession,
    zone: str,
    folder: str = "",
    separator: str = ",",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read the CSV files in a folder as string columns, using each file's own header.

    Spark's reader applies one header to all files, which misaligns files with different columns. Names are
    lowercased, with spaces replaced by underscores. The result has ``dwh_filename`` and ``columns``, which
    defaults to the union of all headers. A column is null where it is missing from a file or line.
    """
    parsed = _parse_by_header(
        scan_text_recursive(spark, f"{zone}/{folder}"), CsvFormat(separator), columns
    )
    return with_source_file(parsed, zone, _DATE_PARTITION_GLOB).select(
        SOURCE_FILE, "fields.*"
    )


def string_schema(names: Sequence[str]) -> str:
    """Build a DDL schema that declares every given column as ``STRING``."""
    return ", ".join(f"{quote_name(name)} STRING" for name in names)


def _filter_data_lines(lines: DataFrame, has_header: bool) -> DataFrame:
    flagged = lines.withColumn(
        "is_header", is_first_line() if has_header else F.lit(False)
    )
    return flagged.filter(~F.col("is_header") & (F.trim("value") != ""))


def _parse_by_header(
    lines: DataFrame, csv_format: CsvFormat, columns: Sequence[str] | None
) -> DataFrame:
    """Return each data line's ``file_path`` and a ``fields`` struct, parsed using that file's header."""
    header = F.replace(F.lower("value"), F.lit(" "), F.lit("_"))
    first_lines = (
        lines.filter("split = 0")
        .withColumn("is_header", is_first_line())
        .filter("is_header")
    )
    headers = scratch.materialize(
        first_lines.select(
            _DATE_PARTITION_GLOB, csv_format.split(header).alias("names")
        ),
        "csv-headers",
    )
    names = headers.select(F.posexplode("names").alias("position", "name")).filter(
        F.col("name") != ""
    )
    if columns is not None:
        names = names.filter(F.col("name").isin(list(columns)))
    positions = (
        names.groupBy("name")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .collect()
    )
    if columns is None:
        columns = [
            row.name for row in sorted(positions, key=lambda row: (row.first, row.name))
        ]

    fields = [
        f"field_{position}"
        for position in range(max((row.last for row in positions), default=0) + 1)
    ]
    parsed = once(csv_format.parse("value", string_schema(fields)))
    rows = _filter_data_lines(lines, has_header=True).withColumn("parsed", parsed)
    rows = rows.select(
        _DATE_PARTITION_GLOB,
        F.array(*(f"parsed.{name}" for name in fields)).alias("values"),
    )
    output_cols = (
        F.get("values", (F.array_position("names", name) - 1).cast("int")).alias(name)
        for name in columns
    )
    return rows.join(headers, _DATE_PARTITION_GLOB).select(
        _DATE_PARTITION_GLOB, F.struct(*output_cols).alias("fields")
    )


def _parse_partition_date(folder: str) -> date | None:
    match = re.search(r"/year=(\d{4})/month=(\d\d)/day=(\d\d)\Z", folder, re.ASCII)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None
