"""Utilities for running Python on executors over Arrow batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import remitlake
from remitlake.sources.files import Files
from remitlake.sources.workspace import make_unique_path

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_PREPARE_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per SparkContext, so it need not be installed on them.

    Also limit the Arrow batch size unless the session already sets one. At Spark's 64 MB default, each Python
    worker's input and output buffers use more memory than the processing itself.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES * 7 // 4))
    with _PREPARE_LOCK:
        if spark.sparkContext in _PREPARED_CONTEXTS:
            return
        package_dir = Path(remitlake.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{make_unique_path(spark, 'remitlake')}.zip"
        Files(spark).write(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _PREPARED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors first."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches to at most `max_bytes` each, preserving row order. An oversized row gets its own batch."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif batch.num_rows:
            yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array described by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat `dtype` array and row offsets. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column, which Spark transfers without per-element processing. Inverse of `unpack_column`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
