"""Store a corpus as a single stream of token ids, ordered by `doc_id`, in Simple-8b encoded shard files.

A shard is a sequence of frames, each containing complete documents. All integers are little-endian:

    header          "S8B1", then as uint32: CRC-32 of the body; document, block, word and escape counts
    doc ids         int64 per document
    lengths         int64 per document
    words           uint64 each
    word offsets    uint32 per block, plus an end offset
    escape offsets  uint32 per block, plus an end offset
    escapes         uint32 each

The `manifest` Parquet table next to the shards has one row per frame: its `file`, `offset`, `length`,
`n_tokens` and `start` position in the stream. The manifest is written last, and only the files it
lists are part of the stream; a retried task writes a new file.
"""

import struct
import uuid
import zlib
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import simple8b
from remitlake.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from remitlake.llm.frames import materialise, to_valid_utf8
from remitlake.llm.storage import create_output_folder, create_file, open_file
from remitlake.llm.tokenizing import load_encoder
from remitlake.llm.word_cache import flat_ids, id_column, id_type, read_tokenizer
from remitlake.operators.running import with_running_totals
from remitlake.sources.files import Files
from remitlake.sources.workspace import scratch_dir

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4s5I")
_SECTION_DTYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4")
_FRAMES_PER_TASK = 32

IdExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_tokenized(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize the full `text` of each `doc_id` with the tokenizers library and write the ids to a new `folder`.

    `end_id` is appended to every document. Returns the manifest. Null text is treated as empty, and invalid
    UTF-8 is replaced with U+FFFD. Rows with a null id cannot be ordered and are dropped. Rows with duplicate
    ids are all written, ordered by content hash. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer)
    )
    return _write(
        documents, to_valid_utf8("text"), partial(_tokenize, definition), folder, end_id
    )


def write_ids(
    encoded_df: DataFrame, folder: str, end_id: int | None = None
) -> DataFrame:
    """Write rows of `doc_id` and uint32 `ids` (packed or not) like `write_tokenized`, treating null `ids` as empty."""
    return _write(encoded_df, F.col("ids"), flat_ids, folder, end_id)


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, stream `start`, `n_tokens` and `ids`. A corrupt frame raises an error."""
    manifest_df = _read_manifest(spark, folder)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest_df.count() // _FRAMES_PER_TASK
    )
    read_partition = partial(_read_documents, Files(spark).address(folder), packed)
    schema = f"doc_id long, start long, n_tokens long, ids {id_type(packed)}"
    return map_batches(manifest_df.repartition(num_partitions), read_partition, schema)


def read_span(spark: SparkSession, folder: str, begin: int, end: int) -> DataFrame:
    """Read the token ids in the stream range [`begin`, `end`) as one row of `start` and `ids` per frame.

    Only blocks that overlap the range are decoded.
    """
    manifest_df = _read_manifest(spark, folder).filter(
        f"greatest(start, {begin:d}) < least(start + n_tokens, {end:d})"
    )
    read_partition = partial(_read_span, Files(spark).address(folder), begin, end)
    return map_batches(
        manifest_df, read_partition, f"start long, ids {id_type(packed=False)}"
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _tokenize(definition: Broadcast, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return load_encoder(definition.value)(texts)


def _write(
    df: DataFrame, content: Column, ids_of: IdExtractor, folder: str, end_id: int | None
) -> DataFrame:
    spark = df.sparkSession
    folder = create_output_folder(spark, folder)
    valid_df = df.select(F.col("doc_id").cast("long"), content.alias("content")).filter(
        F.col("doc_id").isNotNull()
    )
    sort_keys = "doc_id", F.xxhash64("content")
    sorted_df = valid_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "shard long, file string, offset long, length long, n_tokens long"
    metadata_df = map_batches(
        sorted_df, partial(_write_shard, ids_of, folder, end_id), schema
    )
    with scratch_dir(spark, "frames") as scratch:
        frames_df = with_running_totals(
            materialise(metadata_df, f"{scratch}/frames"),
            ["shard", "offset"],
            ["n_tokens"],
        )
        start = (F.col("running_n_tokens") - F.col("n_tokens")).alias("start")
        return materialise(
            frames_df.select("file", "offset", "length", "n_tokens", start),
            f"{folder}/manifest",
        )


def _write_shard(
    ids_of: IdExtractor, folder: str, end_id: int | None, batches: Batches
) -> Batches:
    batches = slice_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    frames = []
    offset = 0
    filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:8]}.s8b"
    with create_file(f"{folder}/{filename}") as file:
        for batch in chain([first_batch], batches):
            ids, offsets = ids_of(batch["content"])
            lengths = np.diff(offsets)
            if end_id is not None:
                ids, lengths = np.insert(ids, offsets[1:], end_id), lengths + 1
            length = file.write(
                _serialise_frame(
                    batch["doc_id"].to_numpy(), lengths, simple8b.encode(ids)
                )
            )
            frames.append(
                {
                    "shard": shard_id,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                    "n_tokens": len(ids),
                }
            )
            offset += length
    yield pa.RecordBatch.from_pylist(frames)


def _serialise_frame(
    doc_ids: np.ndarray, lengths: np.ndarray, encoded: simple8b.EncodedIds
) -> bytes:
    sections = (
        doc_ids,
        lengths,
        encoded.words,
        encoded.word_offsets,
        encoded.escape_offsets,
        encoded.escapes,
    )
    body = b"".join(
        section.astype(dtype, copy=False).tobytes()
        for section, dtype in zip(sections, _SECTION_DTYPES)
    )
    counts = (
        len(doc_ids),
        len(encoded.word_offsets) - 1,
        len(encoded.words),
        len(encoded.escapes),
    )
    return _HEADER.pack(_MAGIC, zlib.crc32(body), *counts) + body


def _read_frame(
    folder: str, frame: dict
) -> tuple[np.ndarray, np.ndarray, simple8b.EncodedIds]:
    with open_file(f"{folder}/{frame['file']}") as file:
        buffer = memoryview(file.read_at(frame["length"], frame["offset"]))
    magic, checksum, num_documents, num_blocks, words, escapes = _HEADER.unpack_from(
        buffer
    )
    body = buffer[_HEADER.size :]
    counts = (
        num_documents,
        num_documents,
        words,
        num_blocks + 1,
        num_blocks + 1,
        escapes,
    )
    offsets = lengths_to_offsets(
        [
            count * np.dtype(dtype).itemsize
            for count, dtype in zip(counts, _SECTION_DTYPES)
        ]
    )
    if magic != _MAGIC or offsets[-1] != len(body) or zlib.crc32(body) != checksum:
        raise ValueError(f"{frame['file']} is damaged at byte {frame['offset']}")
    sections = (
        np.frombuffer(body, *section)
        for section in zip(_SECTION_DTYPES, counts, offsets)
    )
    doc_ids, lengths, words, word_offsets, escape_offsets, escapes = sections
    return (
        doc_ids,
        lengths,
        simple8b.EncodedIds(words, escapes, word_offsets, escape_offsets),
    )


def _read_documents(folder: str, packed: bool, batches: Batches) -> Batches:
    for batch in batches:
        for frame in batch.to_pylist():
            doc_ids, lengths, encoded = _read_frame(folder, frame)
            offsets = lengths_to_offsets(lengths)
            ids = id_column(
                simple8b.decode(encoded.words, encoded.escapes), offsets, packed
            )
            starts = frame["start"] + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )


def _read_span(folder: str, begin: int, end: int, batches: Batches) -> Batches:
    for batch in batches:
        for frame in batch.to_pylist():
            start = max(begin - frame["start"], 0)
            stop = min(end - frame["start"], frame["n_tokens"])
            start_block, offset = divmod(start, simple8b.BLOCK_SIZE)
            _, _, encoded = _read_frame(folder, frame)
            ids = encoded.blocks(start_block, -(-stop // simple8b.BLOCK_SIZE))[
                offset : offset + stop - start
            ]
            span = id_column(ids, np.array([0, len(ids)]), packed=False)
            yield pa.record_batch({"start": [frame["start"] + start], "ids": span})
