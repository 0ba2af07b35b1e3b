"""Small helpers over the Hadoop file system the cluster uses (HDFS, S3, GCS or local).

Only paths a job creates in the same run are ever removed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

from tickerlake.session import output_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table whose last write committed."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly below ``path``, by name; none if it does not exist."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).isFile():
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path) if status.isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _fs(spark, path)
    fs.create(hadoop_path, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output); never call on user paths."""
    fs, hadoop_path = _fs(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def staging_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for intermediate output."""
    return output_path(spark, "_staging", f"{purpose}-{uuid.uuid4().hex}")


def source_tag(spark: SparkSession, path: str) -> str:
    """Short stable tag of a source folder, so outputs of different sources never mix.

    The path is completed by its file system, so the tag does not depend on the
    working directory unless the path itself does.
    """
    fs, hadoop_path = _fs(spark, path)
    return hashlib.sha1(fs.makeQualified(hadoop_path).toString().encode()).hexdigest()[:12]
