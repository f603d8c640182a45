"""File system utilities for local, HDFS and object store paths."""

import posixpath
import uuid
from contextlib import closing
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Parquet options for frequently rewritten data. Writer version 2 delta-encodes ids and sequence numbers.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = get_fs_and_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {location}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def get_folder_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, path = get_fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, most recently modified first."""
    fs, path = get_fs_and_path(spark, f"{folder}/{pattern}")
    statuses = sorted(
        fs.globStatus(path) or [], key=lambda status: -status.getModificationTime()
    )
    return [status.getPath().toString() for status in statuses]


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a location's sidecar marker file, or None if it does not exist."""
    fs, path = get_fs_and_path(spark, f"{location}.candlemill")
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a location's sidecar marker file, overwriting any existing marker."""
    fs, path = get_fs_and_path(spark, f"{location}.candlemill")
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def ensure_managed_folder(spark: SparkSession, location: str, note: str = "") -> str:
    """Create an output folder for Spark to overwrite, or verify that this library created the existing one.

    A sidecar marker file containing ``note`` records ownership, so a mistyped path raises an error instead of
    overwriting unrelated data.
    """
    if read_marker(spark, location) is None:
        if exists(spark, location):
            raise FileExistsError(
                f"{location} exists and was not created by this library"
            )
        write_marker(spark, location, note)
    ensure_folder(spark, location)
    return location


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within the same file system. The target must not exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_parquet_atomic(df: DataFrame, location: str) -> None:
    """Write Parquet to a new folder atomically, by writing to a temporary folder and renaming it."""
    temp_location = posixpath.join(
        posixpath.dirname(location.rstrip("/")), f"_{uuid.uuid4().hex}"
    )
    df.write.parquet(temp_location)
    rename(df.sparkSession, temp_location, location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, defaulting to the session's scheme and host."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def ensure_mounted_folder(spark: SparkSession, location: str) -> str:
    """Create a folder on a mounted file system and return its local path."""
    uri = urlparse(qualify_path(spark, location))
    if uri.scheme != "file":
        raise ValueError(f"{location} is not on a mounted file system")
    ensure_folder(spark, location)
    return unquote(uri.path)
