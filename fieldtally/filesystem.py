"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Forces Spark to write a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its URI scheme, as it appears in Spark file listings."""
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names directly under ``root``, or an empty list if it does not exist."""
    pattern, fs = _resolve_hadoop_path(spark, f"{root}/*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or ())


def list_committed_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Return the `subfolders` that contain a ``_SUCCESS`` marker from a completed write."""
    pattern, fs = _resolve_hadoop_path(spark, f"{root}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or ()
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    path, fs = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, location: str) -> bool:
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def path_exists(spark: SparkSession, location: str) -> bool:
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    path, fs = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
