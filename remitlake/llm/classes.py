"""Compute each item's connected component and link count from links found within bounded blocks.

The full edge list is never materialised. Exact duplicates are collapsed to one representative, and each block
emits one row per linked item, with its link count and the minimum id reachable within that block.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import Batches, map_batches
from remitlake.llm.frames import materialise

SUMMARY_SCHEMA = "representative long, leader long, links long"


def with_representatives(items: DataFrame, scratch_path: str) -> DataFrame:
    """Add each fingerprint's minimum id as `representative` and its row count as `copies`.

    `items` is a materialised table of `id` and `fingerprint`. An item with a null fingerprint represents only itself.
    """
    by_fingerprint = items.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    duplicate_groups = by_fingerprint.agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = items.join(
        materialise(duplicate_groups, f"{scratch_path}/twins"), "fingerprint", "left"
    ).drop("fingerprint")
    return joined.withColumn(
        "representative", F.coalesce("representative", "id")
    ).fillna({"copies": 1})


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the `SUMMARY_SCHEMA` columns for one block, where the items at `left[i]` and `right[i]` are linked."""
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])

    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    return np.stack((ids, min_ids[root], link_counts))[:, link_counts > 0]


def build_summary_batch(summaries: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Combine the `summarise_links` results of any number of blocks into one record batch."""
    columns = np.concatenate([np.empty((3, 0), np.int64), *summaries], axis=1)
    return pa.record_batch(list(columns), names=["representative", "leader", "links"])


def with_connected_components(
    members: DataFrame,
    summaries: DataFrame,
    scratch_path: str,
    block_size: int = 500_000,
) -> DataFrame:
    """Add `component_id` and `n_links` to the result of `with_representatives`. Each link must be in one block only."""
    component_columns = {
        "component_id": F.coalesce("least", "representative"),
        "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
    }
    resolved = _resolve_components(summaries, scratch_path, block_size, level=0)
    return (
        members.join(resolved, "representative", "left")
        .withColumns(component_columns)
        .drop("least", "links")
    )


def _resolve_components(
    summaries: DataFrame, scratch_path: str, block_size: int, level: int
) -> DataFrame:
    """Return each `representative` with the minimum id reachable across all blocks (`least`) and its total `links`.

    An item with different `leader` values in different blocks links those leaders. These cross-block links
    form a smaller graph, which is partitioned into blocks and resolved recursively.
    """
    summaries = materialise(summaries, f"{scratch_path}/summaries-{level}")
    totals = summaries.groupBy("representative").agg(
        F.min("leader").alias("least"), F.sum("links").alias("links")
    )
    totals = materialise(totals, f"{scratch_path}/totals-{level}")
    cross_block_links = (
        summaries.drop("links").join(totals, "representative").filter("leader != least")
    )
    cross_block_links = materialise(
        cross_block_links.select("leader", "least").distinct(),
        f"{scratch_path}/bridges-{level}",
    )
    n_blocks = math.ceil(cross_block_links.count() / block_size)
    if not n_blocks:
        return totals

    if n_blocks == 1:
        merged_components = map_batches(
            cross_block_links.coalesce(1), _summarise_cross_block_links, SUMMARY_SCHEMA
        )
    else:
        # Partition each link by its smaller endpoint hash, so adjacent links tend to share a block.
        endpoint_hashes = [
            F.xxhash64(F.lit(level), endpoint) for endpoint in cross_block_links.columns
        ]
        partitioned = cross_block_links.repartitionByRange(
            n_blocks, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
        )
        merged_components = _resolve_components(
            map_batches(partitioned, _summarise_cross_block_links, SUMMARY_SCHEMA),
            scratch_path,
            block_size,
            level + 1,
        )
    merged_components = materialise(
        merged_components.drop("links").toDF("least", "overall"),
        f"{scratch_path}/onward-{level}",
    )
    joined = totals.join(merged_components, "least", "left")
    return joined.select(
        "representative", F.coalesce("overall", "least").alias("least"), "links"
    )


def _summarise_cross_block_links(batches: Batches) -> Batches:
    if block := list(batches):
        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in (0, 1) for batch in block]
        )
        ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
        yield build_summary_batch(
            [summarise_links(ids, np.ones_like(ids), *np.split(endpoint_indices, 2))]
        )
