"""File utilities built on the Hadoop FileSystem API, for both file systems and object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def child(root: str, *names: str) -> str:
    """Join ``names`` onto a directory path or object store URI."""
    return "/".join([str(root).rstrip("/"), *names])


def redact_path(path: str) -> str:
    """Strip ``user:password@`` credentials and any signed query string so the path is safe to log."""
    without_credentials = re.sub(r"://[^/@]*:[^@]*@", "://", str(path))
    return re.sub(r"\?[^/]*=.*", "", without_credentials)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child(folder, SUCCESS_MARKER))


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of non-hidden directories directly under ``root``, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    if not fs.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(redact_path(path))
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
