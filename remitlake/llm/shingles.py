"""Build the shingle sets of a corpus and prune them to the shingles shared between documents.

A shingle unique to one document affects that document's set size but no intersection. Most
shingles are unique, so they are counted once and then dropped. Shingles are 64-bit hashes,
packed into one binary value per batch and bucket for the shuffle.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from remitlake.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    slice_batches,
    unpack_column,
)
from remitlake.llm.words import Words, build_translation_table, mix64

_WHITESPACE_TABLE = build_translation_table(b" \t\n\x0b\x0c\r")

_SHINGLES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64
# Above this many buckets, a task processes several buckets sequentially.
_MAX_TASKS = 200_000
# Document frequencies are stored in one byte and saturate at this value.
_DOC_FREQUENCY_CAP = 255
# Sample one in this many occurrences to detect hot shingles. The hottest are spread over all buckets to avoid skew.
_SAMPLE_ONE_IN = 1024
_MAX_HOT_SHINGLES = 500_000
_KEY_SHINGLES = 3


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each text as one flat array and its offsets."""
    words = Words.of(texts, _WHITESPACE_TABLE)
    word_counts = np.diff(words.offsets)

    # Zero-pad each text so that the single shingle of a short text does not run into the next text.
    padded = np.zeros(len(words.starts) + width * len(word_counts), np.uint64)
    padded[
        np.arange(len(words.starts)) + width * offsets_to_row_indices(words.offsets)
    ] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[position : position + len(rolling_hashes)]

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(sizes)
    index_shifts = (
        words.offsets[:-1] + width * np.arange(len(word_counts)) - offsets[:-1]
    )
    shingles = mix64(
        rolling_hashes[np.arange(offsets[-1]) + np.repeat(index_shifts, sizes)]
    ).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()

    duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    duplicate_indices = duplicate_indices[~np.isin(duplicate_indices, offsets)]
    return np.delete(shingles, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set `size` and `fingerprint` (null if empty) for each (`id`, `text`) row.

    Also returns the id hash (`draw`) and sampled shingles (`spotted`) that `find_overlapping_sets` needs.
    """
    schema = "id long, size long, fingerprint binary, draw long, spotted array<long>"
    return map_batches(texts, partial(_describe, width), schema)


def find_overlapping_sets(
    texts: DataFrame, set_stats: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Find the representatives in `members` that share at least `percent` of their shingles with other sets.

    Returns `id`, `size`, `copies`, the shared `shingles` (packed) and a sort `key` whose prefix tends to match for
    similar sets. The key holds the smallest shingles whose document frequency is close to the set's median.
    """
    total_shingles = set_stats.agg(F.sum("size")).first()[0] or 0
    buckets = max(_MIN_BUCKETS, total_shingles // _SHINGLES_PER_BUCKET)
    hot = texts.sparkSession.sparkContext.broadcast(_find_hot_shingles(set_stats))

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        return _count_doc_frequencies(bucket, hot.value, buckets)

    def assemble_sets(postings: pa.Table, sets: pa.Table) -> pa.Table:
        return _assemble_sets(postings, sets, percent)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(buckets, _MAX_TASKS), "bucket").groupBy("bucket")

    bucketed_df = map_batches(
        texts,
        partial(_partition_shingles, width, hot, buckets),
        "bucket int, shingle binary, id binary",
    )
    shared_shingles = group_by_bucket(bucketed_df).applyInArrow(
        count_frequencies, "bucket int, shingle binary, id binary, holders binary"
    )
    representatives = members.filter("id = representative AND size > 0")
    sets = representatives.select(
        (F.col("draw") % buckets).cast("int").alias("bucket"), "id", "size", "copies"
    )
    schema = "id long, size long, copies long, shingles binary, key array<long>"
    return (
        group_by_bucket(shared_shingles)
        .cogroup(group_by_bucket(sets))
        .applyInArrow(assemble_sets, schema)
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) >> 1).view(np.int64)


def _describe(width: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        id_hashes = _hash_ids(batch["id"].to_numpy())
        spans = pairwise(offsets.tolist())
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
            for start, end in spans
        ]
        sample_indices = np.flatnonzero(
            (shingles ^ np.repeat(id_hashes, sizes)) & (_SAMPLE_ONE_IN - 1) == 0
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "draw": id_hashes,
                "spotted": to_list_array(
                    shingles[sample_indices], np.searchsorted(sample_indices, offsets)
                ),
            }
        )


def _find_hot_shingles(set_stats: DataFrame) -> np.ndarray:
    """Estimate which shingles occur in thousands of documents. This only reduces bucket skew and does not affect results."""
    sample_counts = (
        set_stats.select(F.explode("spotted").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter("count >= 4")
    )
    hottest = sample_counts.orderBy(F.desc("count"), "shingle").limit(_MAX_HOT_SHINGLES)
    return hottest.select("shingle").toArrow()["shingle"].to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(bucket_ids))
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket_ids[starts].astype(np.int32), **packed})


def _partition_shingles(
    width: int, hot: Broadcast, buckets: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets))
        partition_keys = shingles.copy()
        is_hot = _is_in(shingles, hot.value)
        partition_keys[is_hot] = _hash_ids(ids[is_hot])
        yield _pack_by_bucket(partition_keys % buckets, shingle=shingles, id=ids)


def _count_doc_frequencies(bucket: pa.Table, hot: np.ndarray, buckets: int) -> pa.Table:
    shingles, ids = (
        unpack_column(bucket[name], np.int64)[0] for name in ("shingle", "id")
    )
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    doc_freqs = np.minimum(counts, _DOC_FREQUENCY_CAP).astype(np.uint8)[inverse]
    doc_freqs[_is_in(shingles, hot)] = _DOC_FREQUENCY_CAP
    shared_indices = np.flatnonzero(doc_freqs > 1)
    postings = _pack_by_bucket(
        _hash_ids(ids[shared_indices]) % buckets,
        shingle=shingles[shared_indices],
        id=ids[shared_indices],
        holders=doc_freqs[shared_indices],
    )
    return pa.Table.from_batches([postings])


def _assemble_sets(postings: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    shingles, ids = (
        unpack_column(postings[name], np.int64)[0] for name in ("shingle", "id")
    )
    doc_freqs = unpack_column(postings["holders"], np.uint8)[0]
    order = np.argsort(ids)
    set_ids, sizes, copies = (
        sets[name].to_numpy() for name in ("id", "size", "copies")
    )
    starts, ends = (
        np.searchsorted(ids[order], set_ids, side) for side in ("left", "right")
    )

    rows, packed_shingles, keys = [], [], []
    for row in np.flatnonzero(100 * (ends - starts) >= percent * sizes):
        indices = order[starts[row] : ends[row]]
        indices = indices[doc_freqs[indices] > min(copies[row], _DOC_FREQUENCY_CAP - 1)]
        if 100 * len(indices) >= percent * sizes[row]:
            median_freq = float(np.sort(doc_freqs[indices])[len(indices) // 2])
            near_median = indices[
                (doc_freqs[indices] >= median_freq / 2)
                & (doc_freqs[indices] <= median_freq * 2)
            ]
            rows.append(row)
            packed_shingles.append(np.sort(shingles[indices]).tobytes())
            keys.append(np.sort(shingles[near_median])[:_KEY_SHINGLES])
    result = sets.select(["id", "size", "copies"]).take(pa.array(rows, pa.int64()))
    result = result.append_column("shingles", pa.array(packed_shingles, pa.binary()))
    return result.append_column("key", pa.array(keys, pa.list_(pa.int64())))
