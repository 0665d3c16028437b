"""Small file-system helpers over Hadoop's FileSystem API (any URI Spark can write)."""

from __future__ import annotations

import os
import re
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def qualify(path: str) -> str:
    """Absolute form of a local path (``file:`` URIs included); other URIs unchanged."""
    if path.startswith("file:"):
        return os.path.abspath(urlparse(path).path)
    if _SCHEME.match(path):
        return path
    return os.path.abspath(path)


def as_dir(path: str) -> str:
    """The path with exactly one trailing slash."""
    return qualify(path).rstrip("/") + "/"


def paths_overlap(source: str, destination: str) -> bool:
    """True when the two folders are equal or one lies inside the other."""
    a, b = as_dir(source), as_dir(destination)
    return a.startswith(b) or b.startswith(a)


class PathOverlapError(ValueError):
    """A destination equal to, inside or above a source folder."""


def check_no_overlap(sources, destination: str) -> None:
    """Refuse a destination that equals, contains or lies inside any source."""
    if isinstance(sources, str):
        sources = [sources]
    for source in sources or []:
        if source and paths_overlap(source, destination):
            raise PathOverlapError(
                f"destination {destination!r} overlaps source {source!r}; refusing to write")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (used for stage markers)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rebase_uri(root: str):
    """A path map that places ``scheme://bucket/key`` at ``<root>/bucket/key``.

    Used to run specs that name object-store locations against another
    filesystem (a mount, a test folder).
    """
    base = root.rstrip("/")

    def rebase(uri: str) -> str:
        return f"{base}/{uri.split('://', 1)[-1]}"

    return rebase
