"""Exact Jaccard similarity self-join of documents on their word shingles, using a token-group matrix.

This follows LES3 (Li, Yu and Koudas, 2021), with shingles as the tokens:

1. Sort similar documents together and split them into groups of bounded size.
2. Store the union of each group's shingles as one row of the matrix.
3. Use a document's overlap with that union to compute an upper bound on its similarity to any group member.
4. Compare a document with the individual members only if its upper bound reaches the threshold.

The matrix is sparse, so bounds are computed only for groups that share one of their rarest
shingles (prefix filtering). A passage quoted by many unrelated documents is never among those shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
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
from remitlake.llm.shingles import describe_sets, find_overlapping_sets
from remitlake.sources.workspace import scratch_dir

_GROUP_BYTES = 8 * 1024**2
_COLUMN_CHUNK_SIZE = 16_384
_GROUP_SCHEMA = "group long, ids array<long>, sizes array<long>, copies array<long>, shingles array<long>, holders binary"


def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 80, group_size: int = 128
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and A to Z are lower-cased. A shingle set holds the distinct
    `width`-word n-grams of the full text; a shorter text forms a single shingle. Returns, per document,
    `n_shingles`, `component_id` (the smallest id in its connected component) and `n_links` (the number of
    directly linked documents, including exact duplicates). `group_size` affects only performance.

    A null or blank text has an empty set and no links. Rows with a null id are dropped. Rows that
    share an id are deduplicated, keeping the text that sorts first. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _cluster_documents(
        deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text"),
        width,
        percent,
        group_size,
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, group_size: int = 128
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns.

    Rows that share an id are deduplicated first. Rows with a null id or no words are never dropped as near duplicates.
    """
    keyed_df = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = (
        _cluster_documents(keyed_df, width, percent, group_size)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_ids),
        keyed_df["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return deduplicated_df.unionByName(documents.filter(F.col("doc_id").isNull()))


def _cluster_documents(
    documents: DataFrame, width: int, percent: int, group_size: int
) -> DataFrame:
    if width < 1 or group_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and group_size must be positive, and percent between 1 and 100"
        )
    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    )
    with scratch_dir(documents.sparkSession, "jaccard") as tmp_dir:
        set_stats = materialise(describe_sets(texts, width), f"{tmp_dir}/described")
        members = with_representatives(set_stats.drop("spotted"), tmp_dir)
        sets = materialise(
            find_overlapping_sets(texts, set_stats, members, width, percent),
            f"{tmp_dir}/sets",
        )

        # Ending the range partition key with the id avoids skew: even the largest cluster of similar documents splits evenly.
        sorted_sets = sets.repartitionByRange("key", "id").sortWithinPartitions(
            "key", "id"
        )
        groups = materialise(
            map_batches(sorted_sets, partial(_form_groups, group_size), _GROUP_SCHEMA),
            f"{tmp_dir}/groups",
        )
        summaries = map_batches(
            _find_candidate_group_pairs(groups, percent, tmp_dir),
            partial(_verify_group_pairs, percent),
            SUMMARY_SCHEMA,
        )

        components = with_connected_components(
            members, summaries, tmp_dir
        ).withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        return materialise_result(
            components.select("doc_id", "n_shingles", "component_id", "n_links"),
            "jaccard-classes",
        )


@dataclass(frozen=True)
class _Group:
    """One token-group matrix row (`shingles`) and its members. `holders` is a shingle-by-member bitmap."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> Self:
        ids, sizes, copies, shingles = (
            row[name].values.to_numpy()
            for name in ("ids", "sizes", "copies", "shingles")
        )
        bitmap = np.frombuffer(row["holders"].as_buffer(), np.uint8).reshape(
            len(shingles), -1
        )
        return cls(ids, sizes, copies, shingles, bitmap)

    def bits(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the unpacked membership bits for the shingles at `columns`, in chunks of bounded size."""
        for start in range(0, len(columns), _COLUMN_CHUNK_SIZE):
            yield np.unpackbits(
                self.holders[columns[start : start + _COLUMN_CHUNK_SIZE]],
                axis=1,
                count=len(self.ids),
            )


def _form_groups(group_size: int, batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for members in _chunk_similar_sets(group_size, batches):
        rows.append(_build_group_row(members))
        n_bytes += rows[-1]["shingles"].nbytes
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _chunk_similar_sets(group_size: int, batches: Batches) -> Iterator[list[dict]]:
    members, n_bytes = [], 0
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            if members and (
                row["key"][0] != members[0]["key"][0]
                or len(members) == group_size
                or n_bytes > _GROUP_BYTES
            ):
                yield members
                members, n_bytes = [], 0
            members.append(row)
            n_bytes += len(row["shingles"])
    if members:
        yield members


def _build_group_row(members: Sequence[dict]) -> dict:
    sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
    union, columns = np.unique(np.concatenate(sets), return_inverse=True)
    member_indices = offsets_to_row_indices(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )
    bitmap = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bitmap,
        (columns, member_indices // 8),
        (128 >> member_indices % 8).astype(np.uint8),
    )
    return {
        "group": members[0]["id"],
        "ids": [member["id"] for member in members],
        "sizes": [member["size"] for member in members],
        "copies": [member["copies"] for member in members],
        "shingles": union,
        "holders": bitmap.tobytes(),
    }


def _find_candidate_group_pairs(
    groups: DataFrame, percent: int, tmp_dir: str
) -> DataFrame:
    """Return the (`queries`, `target`) group pairs that may contain a match. A null target marks a within-group comparison."""
    postings = groups.select(
        "group", F.posexplode("shingles").alias("column", "shingle")
    )
    group_freqs = (
        postings.groupBy("shingle").agg(F.count("*").alias("width")).filter("width > 1")
    )
    shared_by_group = postings.join(
        materialise(group_freqs, f"{tmp_dir}/widths"), "shingle"
    ).groupBy("group")
    ranked_df = shared_by_group.agg(
        F.sort_array(F.collect_list(F.struct("width", "column")))["column"].alias(
            "rarest_first"
        )
    )

    group_structs = groups.select("group", F.struct("*").alias("members"))
    schema = "group long, least long, most long, shingles array<long>"
    prefixes = materialise(
        map_batches(
            group_structs.join(ranked_df, "group"),
            partial(_build_prefix_entries, percent),
            schema,
        ),
        f"{tmp_dir}/entries",
    )
    left_df = prefixes.select(
        "group", "least", "most", F.explode("shingles").alias("shingle")
    )
    right_df = left_df.toDF("other", "other_least", "other_most", "shingle")
    size_filter = f"100 * most >= {percent} * other_least AND 100 * other_most >= {percent} * least"
    pairs = (
        left_df.join(right_df, "shingle")
        .filter(f"group < other AND {size_filter}")
        .select("group", "other")
        .distinct()
    )

    cross_group_df = pairs.join(group_structs.toDF("group", "queries"), "group").join(
        group_structs.toDF("other", "target"), "other"
    )
    within_group_df = group_structs.filter(F.size("members.ids") > 1).select(
        F.col("members").alias("queries")
    )
    return cross_group_df.select("queries", "target").unionByName(
        within_group_df, allowMissingColumns=True
    )


def _build_prefix_entries(percent: int, batches: Batches) -> Batches:
    """Yield each group's size range and prefix shingles. Groups with matching members must share a prefix shingle.

    If two sets share n shingles, at least one of them is outside the n - 1 most frequent of each set.
    """
    for batch in slice_batches(batches):
        rows = []
        for members, ranking in zip(batch["members"], batch["rarest_first"]):
            group = _Group.read(members)
            columns = ranking.values.to_numpy()
            bitmap = group.holders[columns]
            in_prefix = np.zeros(len(columns), bool)
            for member_index, min_overlap in enumerate(
                -(-percent * group.sizes // 100)
            ):
                positions = np.flatnonzero(
                    bitmap[:, member_index // 8] & (128 >> member_index % 8)
                )
                in_prefix[positions[: max(0, len(positions) - min_overlap + 1)]] = True
            if in_prefix.any():
                size_range = {"least": group.sizes.min(), "most": group.sizes.max()}
                rows.append(
                    {
                        "group": group.ids[0],
                        **size_range,
                        "shingles": group.shingles[columns[in_prefix]],
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _verify_group_pairs(percent: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        summaries = []
        for query_row, target_row in zip(batch["queries"], batch["target"]):
            queries = _Group.read(query_row)
            if target_row.is_valid:
                target = _Group.read(target_row)
                left, right = _find_links(queries, target, percent)
                ids = np.append(queries.ids, target.ids)
                copies = np.append(queries.copies, target.copies)
                summaries.append(
                    summarise_links(ids, copies, left, right + len(queries.ids))
                )
            else:
                left, right = _find_links(queries, queries, percent)
                summaries.append(
                    summarise_links(
                        queries.ids,
                        queries.copies,
                        left[left < right],
                        right[left < right],
                    )
                )
        yield build_summary_batch(summaries)


def _find_links(
    queries: _Group, target: _Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and target indices of matching pairs, verifying only queries whose upper bound reaches `percent`."""
    _, query_columns, target_columns = np.intersect1d(
        queries.shingles, target.shingles, assume_unique=True, return_indices=True
    )
    upper_bounds = sum(
        chunk.sum(axis=0, dtype=np.int64) for chunk in queries.bits(query_columns)
    )
    candidates = np.flatnonzero(
        100 * upper_bounds >= percent * np.maximum(queries.sizes, target.sizes.min())
    )
    if not len(candidates):
        return candidates, candidates

    overlaps = np.zeros((len(candidates), len(target.ids)), np.int64)
    for query_bits, target_bits in zip(
        queries.bits(query_columns), target.bits(target_columns)
    ):
        overlaps += (
            query_bits[:, candidates].astype(np.float32).T
            @ target_bits.astype(np.float32)
        ).astype(np.int64)
    left, right = np.nonzero(
        100 * overlaps
        >= percent * (queries.sizes[candidates, None] + target.sizes - overlaps)
    )
    return candidates[left], right
