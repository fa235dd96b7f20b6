"""File and folder operations on any Hadoop file system (HDFS, object store, local)."""

import os
import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the non-hidden paths exactly ``depth`` levels below a folder."""
    fs, glob_path = _locate(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + "/[!_.]*" * depth
    )
    return [status.getPath().toString() for status in fs.globStatus(glob_path)]


def is_same_filesystem(spark: SparkSession, folder: str, other_folder: str) -> bool:
    """Return whether two existing folders share a file system, so renames between them work."""
    fs, hadoop_path = _locate(spark, folder)
    other_fs, other_path = _locate(spark, other_folder)
    if not fs.getUri().equals(other_fs.getUri()):
        return False
    local_paths = (hadoop_path, other_path) if fs.getUri().getScheme() == "file" else ()
    return len({os.stat(path.toUri().getPath()).st_dev for path in local_paths}) <= 1


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file, overwriting the target. Readers never see a partial file."""
    fs, target_path = _locate(spark, target)
    source_path = _locate(spark, source)[1]
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system has no atomic rename with overwrite.
        os.replace(source_path.toUri().getPath(), target_path.toUri().getPath())
        return
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, target_path, options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, f"{folder}/{name}")


class TemporaryFolder:
    """A unique folder, created on init and deleted when its ``with`` block or Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
