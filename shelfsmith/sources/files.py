"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary file in ``folder``, or None if it is empty."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(value).encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this directory has committed."""
    return exists(spark, f"{path}/_SUCCESS")


def read_or_create_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, creating it from ``build()`` if no write has committed yet."""
    if is_complete(spark, path):
        return spark.read.parquet(path)
    stored_df = write_table(build(), path, replace=True)
    # The cluster may be configured not to write _SUCCESS markers.
    touch(spark, f"{path}/_SUCCESS")
    return stored_df


def write_table(
    df: DataFrame, path: str, replace: bool = False, **options: int | str
) -> DataFrame:
    """Write a Parquet table and read it back. Fail if it already exists, unless ``replace`` is set."""
    df.write.mode("overwrite" if replace else "errorifexists").options(
        **options
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


class ProcessTempDir:
    """A unique temporary directory owned by this process. This module deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}.{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. The directory must already exist."""
        self._system.deleteOnExit(self._location)
