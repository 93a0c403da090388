"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from kerbside.files import FileSystem

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must not already exist, and return its fully qualified URI for use in tasks."""
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    filesystem.make_folder(folder)
    return filesystem.address(folder)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A failed task leaves no partial output visible to readers, and a retried task overwrites its own file.
    """
    filesystem, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = address.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
