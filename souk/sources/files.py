"""Small file-system helpers over Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging, scratch)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; false, and nothing is written, if ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)  # fails if another writer was faster
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A hash of the names, sizes and change times of the files under ``path``.

    The files are listed one at a time, so the driver holds no list of them.
    """
    fs, hpath = _fs_and_path(spark, path)
    digest = hashlib.sha256()
    if fs.exists(hpath):
        listed = fs.listFiles(hpath, True)
        total = count = 0
        while listed.hasNext():
            status = listed.next()
            one = f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}"
            # A sum does not depend on the order of the listing.
            total += int.from_bytes(hashlib.sha256(one.encode()).digest(), "big")
            count += 1
        digest.update(f"{count}:{total}".encode())
    return digest.hexdigest()
