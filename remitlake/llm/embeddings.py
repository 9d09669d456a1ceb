"""Find near-duplicate embeddings using ITQ codes, multi-index Hamming tables and exact cosine reranking.

The hash tables store only ids and 32-byte codes. A bucket larger than a block is salted into parts, and each
pair of parts forms its own block, so no task holds a whole bucket and no pair is missed. The original vectors
are joined back only for rows that have a candidate in their block.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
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
from remitlake.llm.classes import (
    SUMMARY_SCHEMA,
    summarise_links,
    build_summary_batch,
    with_connected_components,
    with_representatives,
)
from remitlake.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    deduplicate_by_key,
    materialise,
    materialise_result,
)
from remitlake.llm.itq import CodeIndex, normalise_rows
from remitlake.sources.workspace import scratch_dir

_BLOCK_KEYS = ("table", "key", "low", "high")


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 10_000,
    block_size: int = 512,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns each `vec_id` with `n_links`, `component_id` (the minimum id in its connected component) and
    `kept`, which is true for that minimum id. There are no false positives. The hash tables are sized to achieve
    `recall` for pairs exactly at the threshold, so recall is higher for more similar pairs. The codes are trained
    on at most `sample_size` distinct vectors, but every vector is indexed. `block_size` affects only performance.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and neither are
    vectors of different lengths. Rows with a null id are dropped; rows that share an id are deduplicated to the
    minimum vector. Other columns are ignored, and empty input returns no rows.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and sample_size > 0 and block_size > 0
    ):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the sizes must be positive"
        )
    spark = embeddings.sparkSession
    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = deduplicated.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    with scratch_dir(spark, "embeddings") as scratch_path:
        fingerprints = map_batches(
            repartition_if_small(vectors),
            _compute_fingerprints,
            "id long, fingerprint binary, usable boolean",
        )
        members = with_representatives(
            materialise(fingerprints, f"{scratch_path}/described"), scratch_path
        )
        representatives = members.filter("usable AND id = representative").select(
            "id", "copies"
        )
        distinct_vectors = materialise(
            vectors.join(representatives, "id"), f"{scratch_path}/distinct"
        )

        summaries = spark.createDataFrame([], SUMMARY_SCHEMA)
        if n_vectors := distinct_vectors.count():
            index = CodeIndex.fit(
                _sample_unit_vectors(distinct_vectors, sample_size),
                n_vectors,
                threshold,
                recall,
            )
            candidates = _find_candidates(
                distinct_vectors,
                spark.sparkContext.broadcast(index),
                block_size,
                scratch_path,
            )
            summaries = _rerank_candidates(
                candidates.join(distinct_vectors, "id"), threshold
            )

        components = with_connected_components(
            members, summaries, scratch_path
        ).withColumnRenamed("id", "vec_id")
        is_kept = (F.col("vec_id") == F.col("component_id")).alias("kept")
        return materialise_result(
            components.select("vec_id", "n_links", "component_id", is_kept),
            "embedding-classes",
        )


def _flatten_embeddings(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten embeddings into one array of doubles, with NaN for nulls, and return it with each vector's offset."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def _to_matrix(values: np.ndarray, offsets: np.ndarray, dimensions: int) -> np.ndarray:
    """Stack valid vectors as matrix rows. Shorter vectors are zero-padded and longer ones wrap around.

    Each vector is scaled by a power of two, which adds no rounding error and keeps its squared norm within range.
    """
    row_indices = offsets_to_row_indices(offsets)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    flat_indices = (
        row_indices * dimensions
        + (np.arange(len(values)) - offsets[row_indices]) % dimensions
    )
    return np.bincount(
        flat_indices,
        np.ldexp(values, -exponents[row_indices]),
        len(exponents) * dimensions,
    ).reshape(-1, dimensions)


def _compute_fingerprints(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        values, offsets = _flatten_embeddings(batch["embedding"])
        n_nonfinite, n_nonzero = (
            np.diff(lengths_to_offsets(mask)[offsets])
            for mask in (~np.isfinite(values), values != 0)
        )
        is_valid = (n_nonfinite == 0) & (n_nonzero > 0)
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        fingerprints = pa.array(digests, pa.binary(), mask=~is_valid)
        yield pa.record_batch(
            {"id": batch["id"], "fingerprint": fingerprints, "usable": is_valid}
        )


def _sample_unit_vectors(distinct_vectors: DataFrame, sample_size: int) -> np.ndarray:
    sample = (
        distinct_vectors.orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        .select("embedding")
    )
    values, offsets = _flatten_embeddings(sample.toArrow()["embedding"])
    most_common_length = int(np.bincount(np.diff(offsets)).argmax())
    return normalise_rows(_to_matrix(values, offsets, most_common_length))


def _encode_embeddings(index: Broadcast, batches: Batches) -> Batches:
    code_index = index.value
    for batch in slice_batches(batches):
        codes = code_index.codes(
            normalise_rows(
                _to_matrix(
                    *_flatten_embeddings(batch["embedding"]), len(code_index.centre)
                )
            )
        )
        keys = np.stack(
            [code_index.keys(codes, table) for table in range(len(code_index.tables))],
            axis=1,
        )
        row_offsets = np.arange(batch.num_rows + 1)
        columns = {
            "code": pack(codes.ravel(), row_offsets * codes.shape[1]),
            "keys": to_list_array(keys.ravel(), row_offsets * keys.shape[1]),
        }
        yield pa.record_batch({"id": batch["id"], **columns})


def _find_candidates(
    distinct_vectors: DataFrame, index: Broadcast, block_size: int, scratch_path: str
) -> DataFrame:
    """Return each block's rows that are in a candidate pair: `id`, position (`place`) and candidate positions (`partners`)."""
    encoded = map_batches(
        distinct_vectors,
        partial(_encode_embeddings, index),
        "id long, code binary, keys array<long>",
    )
    entries = materialise(encoded, f"{scratch_path}/coded").select(
        "id", "code", F.posexplode("keys").alias("table", "key")
    )
    part_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    skewed_buckets = broadcast_if_small(
        materialise(part_counts.filter("parts > 1"), f"{scratch_path}/crowded")
    )

    salted = entries.join(skewed_buckets, ["table", "key"], "left").fillna({"parts": 1})
    salted = salted.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    replicated = salted.withColumn(
        "meets", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    blocks = replicated.withColumns(
        {"low": F.least("part", "meets"), "high": F.greatest("part", "meets")}
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(index.value, block)

    schema = "table int, key long, low long, high long, id long, place long, partners array<int>"
    return (
        blocks.drop("parts", "meets").groupBy(*_BLOCK_KEYS).applyInArrow(search, schema)
    )


def _search_block(index: CodeIndex, block: pa.Table) -> pa.Table:
    table, _, low_part, high_part = (block[name][0].as_py() for name in _BLOCK_KEYS)
    codes = unpack_column(block["code"], np.uint64)[0].reshape(block.num_rows, -1)
    parts = block["part"].to_numpy()
    low_indices = np.flatnonzero(parts == low_part)
    high_indices = np.flatnonzero(parts == high_part)
    distances = np.zeros((len(low_indices), len(high_indices)), np.uint16)
    for word in codes.T:
        distances += np.bitwise_count(word[low_indices, None] ^ word[high_indices])
    within_radius = distances <= index.radius
    left, right = np.nonzero(
        np.triu(within_radius, 1) if low_part == high_part else within_radius
    )
    left = low_indices[left]
    right = high_indices[right]

    # Deduplicate across hash tables: keep a pair only in the first table where its keys collide.
    for previous_table in range(table):
        if not len(left):
            break
        keys = index.keys(codes, previous_table)
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]

    candidate_indices, positions = np.unique(
        np.append(left, right), return_inverse=True
    )
    offsets = np.searchsorted(
        positions[: len(left)], np.arange(len(candidate_indices) + 1)
    )
    candidates = (
        block.select([*_BLOCK_KEYS, "id"])
        .take(candidate_indices)
        .append_column("place", pa.array(np.arange(len(candidate_indices))))
    )
    return candidates.append_column(
        "partners", to_list_array(positions[len(left) :].astype(np.int32), offsets)
    )


def _rerank_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    def rerank(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        values, offsets = _flatten_embeddings(block["embedding"])
        lengths = np.diff(offsets)
        neighbours = block["partners"].combine_chunks()
        left = neighbours.value_parent_indices().to_numpy()
        right = neighbours.flatten().to_numpy()
        vectors = _to_matrix(values, offsets, lengths.max())
        dot_products = vectors @ vectors.T
        similarities = dot_products[left, right] / np.sqrt(
            dot_products[left, left] * dot_products[right, right]
        )
        is_match = (similarities >= threshold) & (lengths[left] == lengths[right])
        summary = summarise_links(
            block["id"].to_numpy(),
            block["copies"].to_numpy(),
            left[is_match],
            right[is_match],
        )
        return pa.Table.from_batches([build_summary_batch([summary])])

    return candidates.groupBy(*_BLOCK_KEYS).applyInArrow(rerank, SUMMARY_SCHEMA)
