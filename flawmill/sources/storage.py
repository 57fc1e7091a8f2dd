"""Path utilities and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder for checkpoints and temporary output that all executors can access.

    The folder is configured with ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="flawmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return sorted("/".join(name.split("/")[-depth:]) for name in matched_paths)


def source_file_path() -> Column:
    """Return the full, URL-decoded path of each row's source file."""
    return _decode_url_path("_metadata.file_path")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a DataFrame, including empty files, which the scan skips.

    Paths are loaded from Spark's file index within the JVM, without passing through Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        _decode_url_path("value").alias("path")
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, in the same format as ``source_file_path``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_storage_usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def write_metadata(
    spark: SparkSession, folder: str, name: str, content: dict[str, Any]
) -> None:
    """Atomically write a small JSON metadata file. Existing files are never overwritten."""
    write_bytes(spark, folder, name, json.dumps(content).encode())


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically write a small file, failing if it already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"Another run has already written {folder}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder written by this run. The target must not exist."""
    (file_system, src), (_, dst) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if file_system.exists(dst):
        raise FileExistsError(f"{target} already exists")
    if not file_system.exists(dst.getParent()):
        file_system.mkdirs(dst.getParent())
    if not file_system.rename(src, dst):
        raise OSError(f"Could not rename {source} to {target}")


def read_metadata(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a JSON metadata file written by ``write_metadata``."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _decode_url_path(url_column: str) -> Column:
    return url_decode(replace(url_column, lit("+"), lit("%2B")))


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
