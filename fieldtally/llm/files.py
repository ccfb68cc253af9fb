"""Binary file I/O from within tasks, on any file system that PyArrow supports."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from fieldtally.filesystem import qualify_path, subfolders
from fieldtally.task_files import locate, whole_file


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path for use in tasks. Raises FileExistsError if it is not empty."""
    if subfolders(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    file_system, file_path = locate(path)
    return file_system.open_input_file(file_path)


def create_file(path: str) -> AbstractContextManager[pa.NativeFile]:
    return whole_file(*locate(path))
