"""Direct file I/O from Spark tasks on any shared filesystem that Arrow supports (a mount, HDFS, S3, GCS)."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from remitlake.sources.files import Files

BUFFER_BYTES = 1024**2


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise if it contains files, as they are never deleted."""
    files = Files(spark)
    if files.find(folder, "*"):
        raise ValueError(f"{folder} is not empty; choose another folder")
    files.make_folder(folder)
    return files.address(folder)


def _locate(address: str) -> tuple[FileSystem, str]:
    if address.startswith("file:"):
        return LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(address)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    filesystem, path = _locate(address)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.unfinished"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
