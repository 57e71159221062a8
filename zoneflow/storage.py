"""Hadoop FileSystem helpers that work with any path Spark can read."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and host."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path``, without scheme or host."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders matching a glob pattern, without listing their contents."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    folders = [
        match
        for match in file_system.globStatus(hadoop_path) or []
        if match.isDirectory()
    ]
    return sorted(folder.getPath().toString() for folder in folders)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the percent-encoded URIs of non-empty files matching a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    files = [
        match
        for match in file_system.globStatus(hadoop_path) or []
        if match.isFile() and match.getLen()
    ]
    return [file.getPath().toUri().toString() for file in files]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in name order, or ``None``. Other matches are not fetched from the JVM."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a table definition."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    file_system, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path) and not file_system.exists(
        hadoop_path
    ):
        raise OSError(f"could not create {path}")


def create_folder(
    spark: SparkSession, path: str, file_name: str, content: bytes
) -> None:
    """Create a folder with one small file at a temporary path and rename it, so readers never see it empty."""
    file_system, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    create_file(spark, f"{temp_path}/{file_name}", content)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise OSError(f"could not create {path}")
