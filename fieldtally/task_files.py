"""Files that tasks list, read and write themselves, on any file system that PyArrow can reach.

Paths are spelt as `filesystem.qualified_path` gives them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


def locate(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, and the name that the path has there."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def whole_file(file_system: FileSystem, name: str) -> Iterator[pa.NativeFile]:
    """A file that takes its place only once it is whole, so a task may be lost or run twice."""
    folder = name.rpartition("/")[0]
    file_system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(unfinished, name)
