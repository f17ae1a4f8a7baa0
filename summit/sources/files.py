"""File system helpers that work on any Hadoop file system (local, HDFS, object stores).

They go through the JVM's Hadoop ``FileSystem`` of the session, so the same
code reaches ``file:``, ``hdfs:`` or a cloud connector's scheme. Only
metadata and renames pass through here; data is always read and written by
Spark tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from summit.errors import MissingInputError


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _hidden(name: str) -> bool:
    # Spark's file sources skip names starting with "_" or ".", at any depth.
    return name.startswith(("_", "."))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob, folders walked recursively; raises if none.

    Hidden files and folders found inside a folder (names starting with
    ``_`` or ``.``) are left out, as Spark's file sources leave them out; a
    file named by the path itself is always kept.
    """
    fs, p = _jvm_path(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None or len(statuses) == 0:
        raise MissingInputError(f"no input matches {pattern}")
    files = []
    pending = list(statuses)
    while pending:
        st = pending.pop()
        if st.isDirectory():
            pending.extend(child for child in fs.listStatus(st.getPath()) if not _hidden(child.getPath().getName()))
        else:
            files.append(st.getPath().toString())
    if not files:
        raise MissingInputError(f"no input file under {pattern}")
    return sorted(files)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``; none if it does not exist."""
    fs, p = _jvm_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def newest_version(spark: SparkSession, table: str, last_part: str = "") -> str | None:
    """The newest complete version folder of ``table``; ``last_part`` (such as ``/winners``) is written last."""
    done = [v for v in folders(spark, table) if exists(spark, f"{table}/{v}{last_part}/_SUCCESS")]
    return f"{table}/{max(done)}" if done else None


def next_version(table: str, newest: str | None) -> str:
    """A folder for the version after ``newest``; readers see it once it is complete."""
    number = int(newest.rsplit("/", 1)[1].split("-")[0]) + 1 if newest else 1
    return f"{table}/{number:09d}-{uuid.uuid4().hex}"


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename one file; raises if the target exists or the rename fails."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def drop_checksum_sidecar(spark: SparkSession, path: str) -> None:
    """Remove the hidden ``.<name>.crc`` file a checksumming local file system
    keeps beside ``path``, when this library just wrote ``path`` itself."""
    fs, p = _jvm_path(spark, path)
    sidecar = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files Spark wrote into ``folder`` (no markers or checksums)."""
    fs, p = _jvm_path(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.startswith("part-"):
            out.append(st.getPath().toString())
    return sorted(out)
