"""Write WARC archives, convert whole-file gzip archives to a seekable format, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
`normalise` decompresses it once, writes each record as a separate gzip member, and lists the members in a
sidecar index. Multiple tasks can then read the archive in parallel, and filtering the index limits reads
to the matching records.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from remitlake.llm.batches import SLICE_BYTES, Batches, map_batches, slice_batches
from remitlake.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    deduplicate_by_key,
    materialise,
    materialise_result,
)
from remitlake.llm.storage import (
    BUFFER_BYTES,
    create_output_folder,
    create_file,
    open_file,
)
from remitlake.sources.files import Files
from remitlake.sources.workspace import scratch_dir

PAGE_URN_PREFIX = "urn:page:"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_RECORD_END = b"\r\n\r\n"
# Some servers end header lines without a carriage return, and crawlers store responses verbatim.
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n|\Z")
_MAX_HEADER_BYTES = 16 * 1024**2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".index.jsonl"

_HEADER_FIELDS = [
    (name, pa.string())
    for name in ("record_id", "record_type", "target_uri", "refers_to")
]
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *_HEADER_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*_HEADER_FIELDS, ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)
_OUTCOME_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("file", pa.string()),
        ("records", pa.int64()),
        ("error", pa.string()),
    ]
)


class MalformedArchive(ValueError):
    """Raised when the decompressed content is not a sequence of complete WARC records."""


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Stream pages (`page_id`, `url`, `html`) to a new `folder`, writing one whole-file gzip archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    response record, and the rest become revisit records referencing it. Returns each archive's `path` and `records` count.

    Null html is written as an empty payload. A missing URL defaults to the record id; whitespace and non-ASCII
    bytes in URLs are percent-encoded. Rows with a null id are dropped, and duplicate ids keep the row with the
    minimum html. Other columns are ignored, and empty input produces no archive.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    unique_pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payloads = repartition_if_small(
        unique_pages.select("page_id", F.col("url").cast("binary"), payload)
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_dir(pages.sparkSession, "revisits") as scratch_path:
        with_revisits = payloads.join(
            broadcast_if_small(
                _find_revisits(payloads, min_revisit_bytes, scratch_path)
            ),
            "page_id",
            "left",
        )
        manifest = map_batches(
            with_revisits,
            partial(_write_stream, folder, date, level),
            "path string, records long",
        )
        return materialise(manifest, f"{folder}/manifest")


def normalise(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Rewrite the gzipped archive at each `path` to a new `folder`, with one gzip member per record and a sidecar index.

    Records are streamed byte for byte, so they can be any size. Multi-member archives are also supported.
    Returns each distinct `source` with its output `file` and `records` count. A corrupt or missing archive
    reports an `error` and produces no files, without affecting other archives. Null paths
    are skipped.
    """
    folder = create_output_folder(archives.sparkSession, folder)
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(1, paths.count()))
    outcomes = map_batches(
        partitioned_paths,
        partial(_normalise_archives, folder, level),
        from_arrow_schema(_OUTCOME_SCHEMA),
    )
    return materialise_result(outcomes, "normalised")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's `file`, `offset`, `length` and main header fields."""
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).options(
        pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(folder).withColumn(
        "file", F.concat(F.lit(f"{Files(spark).address(folder)}/"), "file")
    )


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records referenced by rows from `read_index`, with the size and SHA-256 digest of each `payload`.

    The payload is the record's content block without its HTTP headers, so it is empty for a revisit record.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )
    return map_batches(
        index.select("file", "offset", "length"),
        partial(_read, schema),
        from_arrow_schema(schema),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, or with nulls if it is not in `records`."""
    records = materialise_result(records, "records")
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    payload_lookup = originals.select(
        F.col("record_id").alias("refers_to"), *payload_cols
    )
    return originals.unionByName(
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(payload_lookup, "refers_to", "left")
    )


def _find_revisits(
    payloads: DataFrame, min_revisit_bytes: int, scratch_path: str
) -> DataFrame:
    """Map each `page_id` with a duplicate payload to its `original`, shuffling digests instead of payloads."""
    eligible = payloads.where(F.length("payload") >= min_revisit_bytes)
    digests = materialise(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        f"{scratch_path}/digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = digests.join(
        materialise(originals.where("pages > 1"), f"{scratch_path}/originals"), "digest"
    )
    return materialise(
        duplicates.where("page_id != original").select("page_id", "original"),
        f"{scratch_path}/revisits",
    )


def _write_stream(folder: str, date: str, level: int, batches: Batches) -> Batches:
    batches = slice_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with create_file(path) as file:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        for batch in chain([first_batch], batches):
            file.write(
                compressor.compress(
                    b"".join(
                        _build_page_record(date, **page) for page in batch.to_pylist()
                    )
                )
            )
            record_count += batch.num_rows
        file.write(compressor.flush())
    yield pa.record_batch({"path": [path], "records": [record_count]})


def _build_page_record(
    date: str, page_id: int, url: bytes | None, payload: bytes, original: int | None
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        record_type, block = "response", block + payload
    else:
        record_type = f"revisit\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: <{PAGE_URN_PREFIX}{original}>"
    header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{PAGE_URN_PREFIX}{page_id}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: {quote(url or f'{PAGE_URN_PREFIX}{page_id}', safe=string.punctuation)}\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + _RECORD_END


def _normalise_archives(folder: str, level: int, batches: Batches) -> Batches:
    for batch in batches:
        for source in batch["path"].to_pylist():
            stem = (
                posixpath.basename(source)
                .removesuffix(".gz")
                .removesuffix(".warc")
                .lstrip("._")
            )
            filename = (
                f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            )
            try:
                outcome = {
                    "file": filename,
                    "records": _normalise_archive(source, folder, filename, level),
                }
            except (
                MalformedArchive,
                FileNotFoundError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as exc:
                outcome = {"records": 0, "error": str(exc)}
            yield pa.RecordBatch.from_pylist(
                [{"source": source, **outcome}], _OUTCOME_SCHEMA
            )


def _normalise_archive(source: str, folder: str, filename: str, level: int) -> int:
    record_count = offset = 0
    # The sidecar is renamed into place last, so an index never references a missing archive.
    with (
        open_file(source) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), BUFFER_BYTES
        ) as decompressed,
        create_file(f"{folder}/{filename}{_INDEX_SUFFIX}") as sidecar,
        create_file(f"{folder}/{filename}") as archive,
    ):
        while header := _read_header(decompressed):
            fields, compressor = _parse_header_fields(header), zlib.compressobj(
                level, wbits=_GZIP_WBITS
            )
            chunks = chain([header], _read_block(decompressed, fields), [_RECORD_END])
            length = sum(
                archive.write(output)
                for chunk in chunks
                if (output := compressor.compress(chunk))
            )
            length += archive.write(compressor.flush())
            entry = {
                "file": filename,
                "offset": offset,
                "length": length,
                **_extract_record_metadata(fields),
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
            record_count, offset = record_count + 1, offset + length
    return record_count


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record begins with {line[:20]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise MalformedArchive("a record's header does not end")
        header += line
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in lines}


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    header_names = "warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"
    return {
        column: fields.get(name, "").strip("<>") or None
        for (column, _), name in zip(_HEADER_FIELDS, header_names)
    }


def _read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchive("a record has no valid Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, BUFFER_BYTES))):
            raise MalformedArchive("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def _group_adjacent_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group contiguous index entries so each group can be fetched in a single read of bounded size."""
    group = []
    for entry in entries:
        is_adjacent = group and (entry["file"], entry["offset"]) == (
            group[-1]["file"],
            group[-1]["offset"] + group[-1]["length"],
        )
        if group and not (
            is_adjacent and entry["offset"] - group[0]["offset"] < SLICE_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _read(schema: pa.Schema, batches: Batches) -> Batches:
    for group in _group_adjacent_entries(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        with open_file(group[0]["file"]) as file:
            members = io.BytesIO(
                file.read_at(
                    sum(entry["length"] for entry in group), group[0]["offset"]
                )
            )
        records = [
            _parse_record(zlib.decompress(members.read(entry["length"]), _GZIP_WBITS))
            for entry in group
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = _parse_header_fields(_read_header(stream))
    payload = b"".join(_read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload[_HTTP_HEADER_END_PATTERN.search(payload).end() :]
    digest = hashlib.sha256(payload).hexdigest()
    return {
        **_extract_record_metadata(fields),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }
