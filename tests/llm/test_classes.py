"""Tests that edges from separate blocks merge into the correct connected components across multiple levels."""

import random
from collections import Counter
from itertools import pairwise

from remitlake.llm.classes import SUMMARY_SCHEMA, with_connected_components
from tests.llm.corpus import find_connected_components, table


def test_merges_chain_and_star_components_with_one_edge_per_block(spark, tmp_path):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(300, 400)), (500, 501)]
    nodes = [*range(400), 500, 501, 502, 999]
    summaries_df = table(
        spark, [(node, min(edge), 1) for edge in edges for node in edge], SUMMARY_SCHEMA
    )
    members_df = table(
        spark,
        [(node, node, 1) for node in nodes],
        "id long, representative long, copies long",
    )

    components_df = with_connected_components(
        members_df, summaries_df, str(tmp_path), block_size=150
    ).select("id", "component_id", "n_links")
    degrees = Counter(node for edge in edges for node in edge)
    assert sorted(components_df.collect()) == [
        (node, component_id, degrees[node])
        for node, component_id in find_connected_components(nodes, edges).items()
    ]
    assert (tmp_path / "bridges-1").exists()
