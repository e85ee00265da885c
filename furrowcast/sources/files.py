"""Read and write small sidecar files through the file system Spark is configured to use."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession

_SPARK_OUTPUT_NAME = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+=")


def join_path(folder: str, *names: str) -> str:
    """Append path segments to `folder`, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getUri().getScheme() == "file":
        # Bypass checksum files so that sidecar files stay readable after manual edits.
        file_system = file_system.getRawFileSystem()
    return file_system, jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI that resolves identically on every executor."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder whose entries all follow Spark's output naming."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.getFileStatus(jvm_path).isDirectory():
        return False
    entries = file_system.listStatusIterator(jvm_path)
    while entries.hasNext():
        if not _SPARK_OUTPUT_NAME.match(entries.next().getPath().getName()):
            return False
    return True


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError if `path` is missing, with `description` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}")


def write_json(spark: SparkSession, value: Any, path: str) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write((json.dumps(value, indent=2, ensure_ascii=False) + "\n").encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, description: str = "JSON file") -> Any:
    """Read a small JSON document."""
    require_path(spark, path, description)
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_json_or_none(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return None if it is missing, truncated or otherwise invalid."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, ValueError):
        return None
