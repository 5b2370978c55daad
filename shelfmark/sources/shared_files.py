"""File I/O for tasks, on storage shared by all executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from shelfmark.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that it appears at ``uri`` only once it is complete.

    Each task attempt writes to its own hidden temporary file, so failed or duplicate attempts are harmless.
    """
    filesystem, path = _resolve_filesystem(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def file_exists(uri: str) -> bool:
    """Return whether a fully written file exists at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
