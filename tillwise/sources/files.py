"""Utilities for listings and small JSON files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    return "/".join([str(base_path).rstrip("/"), *parts])


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON file atomically. The destination must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(generate_unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temp_directory(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = join(parent_dir, generate_unique_name(prefix))
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {temp_dir}")
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
