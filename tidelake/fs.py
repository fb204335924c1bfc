"""Small file-system helpers that go through Hadoop's FileSystem.

Using the Hadoop API keeps path handling the same on local disks, HDFS and
object stores, which a Python ``os`` call would not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are absent."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder tree holds any file whose name does not start with _ or ."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        relative = status.getPath().toUri().getPath()
        parts = relative.split("/")
        if not any(p.startswith(("_", ".")) for p in parts[len(jpath.toUri().getPath().split("/")):]):
            return True
    return False


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    return bool(fs.rename(src, dst))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    """Delete a path. Callers only pass paths their own run created."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.delete(jpath, recursive))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def newest_numbered(spark: SparkSession, root: str, child: Callable[[int], str], pointer: str,
                    listing: Callable[[], list[int]]) -> int | None:
    """Newest n for which ``child(n)`` exists, found from a pointer file without listing.

    The pointer names a version known to exist; versions after it are probed one
    by one (a writer may have stopped between publishing a version and moving
    the pointer). Without a pointer the folder is listed once.
    """
    text = read_text(spark, f"{root}/{pointer}")
    if text is None or not text.strip():
        versions = listing()
        newest = versions[-1] if versions else None
    else:
        newest = int(text.strip())
    probe = (newest + 1) if newest is not None else 0
    while exists(spark, child(probe)):
        newest = probe
        probe += 1
    return newest
