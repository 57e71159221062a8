"""Read text files, including hidden files that Spark normally skips.

Spark's readers ignore names starting with ``_`` or ``.``, but upstream producers may still use them. These files are
listed through the file system and mounted under aliases in Hadoop ViewFS, so executors can read them in place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import storage

_HIDDEN_FILE_GLOB = "[._]*"
_SPARK_IGNORED_PATH_RE = re.compile(r"/(\.[^/]*|_[^/=]*)(/|\Z)")
# Hadoop writer artifacts: success markers, checksums and in-progress copies.
_NON_DATA_FILE_RE = re.compile(r"/(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_)\Z")


def list_hidden_files(spark: SparkSession, folder_glob: str) -> list[str]:
    """Return the URIs of data files that Spark would skip, directly inside folders matching ``folder_glob``."""
    files = storage.list_files(spark, f"{folder_glob}/{_HIDDEN_FILE_GLOB}")
    return [
        uri
        for uri in files
        if _SPARK_IGNORED_PATH_RE.search(uri[uri.rindex("/") :])
        and not _NON_DATA_FILE_RE.search(uri)
    ]


def scan_text(
    spark: SparkSession, folders: Sequence[str], hidden_uris: Sequence[str] = ()
) -> DataFrame:
    """Read the lines of all files under ``folders`` and in ``hidden_uris``, applying :func:`with_file_metadata`."""
    lines = with_file_metadata(
        spark.read.option("recursiveFileLookup", "true").text(list(folders))
    )
    if not hidden_uris:
        return lines
    mount_table = f"files{uuid.uuid4().hex}"
    # Keep the file extension in each link because Spark uses it to detect compression.
    links = {
        f"/{index}{re.search(r'(\.\w+)?\Z', uri, re.ASCII)[0]}": uri
        for index, uri in enumerate(hidden_uris)
    }
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link.{link}": uri
        for link, uri in links.items()
    }
    hidden_lines = with_file_metadata(
        spark.read.options(**mounts).text(
            [f"viewfs://{mount_table}{link}" for link in links]
        )
    )
    index = F.regexp_extract("file_path", rf"{mount_table}/(\d+)", 1).cast("int")
    return lines.unionByName(
        hidden_lines.withColumn("file_path", F.lit(list(hidden_uris))[index])
    )


def scan_text_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`scan_text` on a single file, or recursively on a folder including its hidden files."""
    root = storage.absolute_path(spark, path)
    hidden_uris = set()
    for depth_glob in _iter_depth_globs(spark, path):
        hidden_uris.update(list_hidden_files(spark, depth_glob))
        for folder in storage.list_folders(spark, f"{depth_glob}/{_HIDDEN_FILE_GLOB}"):
            for nested_glob in _iter_depth_globs(spark, storage.escape_glob(folder)):
                files = [
                    uri
                    for uri in storage.list_files(spark, f"{nested_glob}/*")
                    if not _NON_DATA_FILE_RE.search(uri)
                ]
                hidden_uris.update(
                    f
                    for f in files
                    if _SPARK_IGNORED_PATH_RE.search(
                        unquote(urlsplit(f).path).removeprefix(root)
                    )
                )
    return scan_text(spark, [path], sorted(hidden_uris))


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Select ``value`` with its URL-encoded ``file_path``, the starting byte offset of its ``split``, and ``modified_at``."""
    return lines.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS modified_at",
    )


def is_first_line() -> Column:
    """Flag the first line of each file, even if blank. Requires :func:`with_file_metadata` rows straight from the scan.

    Comparing a row with the previous one natively in Spark requires a shuffle, so this step uses a Python UDF.
    Only one integer per line is sent to Python; the text stays in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_hashes = np.zeros(1, np.int64)
        for batch in batches:
            file_hashes = np.concatenate([file_hashes[-1:], batch.to_numpy()])
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )

    return is_file_start.asNondeterministic()(
        F.when(F.col("split") == 0, F.xxhash64("file_path")).otherwise(0)
    )


def _iter_depth_globs(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield one glob per folder depth, starting at ``pattern`` and stopping at the first level with no children."""
    while storage.find_last_match(spark, f"{pattern}/*"):
        yield pattern
        pattern += "/*"
