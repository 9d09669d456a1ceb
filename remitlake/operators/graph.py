"""Algorithms on the sender-merchant graph, implemented as joins and aggregations.

An edge is a row with `source` and `target` accounts. Adjacency lists are never collected: all aggregations
reduce map-side, and adaptive query execution splits the skewed join partitions of high-degree accounts. It
does so only if neither side is already partitioned, so edges are only joined to materialised tables.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import row_count
from remitlake.sources.tables import replace_table
from remitlake.sources.workspace import checkpoint_df, scratch_dir


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reversed_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every `account` in `edges` with the id of its connected `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every account
    into the neighbour with the smallest hash and drops the resulting self-loops. The graph shrinks
    by a constant factor, so even a long chain takes only a logarithmic number of iterations.
    """
    with scratch_dir(edges.sparkSession, "contraction") as tmp_dir:
        return checkpoint_df(_contract_until_converged(edges, tmp_dir))


def _contract_until_converged(input_edges: DataFrame, tmp_dir: str) -> DataFrame:
    edges = replace_table(input_edges.select("source", "target"), f"{tmp_dir}/edges-0")
    mappings = []
    for iteration in count(1):
        representatives = replace_table(
            _select_representatives(edges, iteration), f"{tmp_dir}/leaders-{iteration}"
        )
        mappings.append(representatives)
        edges = replace_table(
            _contract_edges(edges, representatives), f"{tmp_dir}/edges-{iteration}"
        )
        if edges.isEmpty():
            break

    components = mappings.pop().toDF("account", "component")
    for representatives in reversed(mappings):
        parent_components = components.toDF("leader", "component")
        component_id = F.coalesce("component", "leader").alias("component")
        components = representatives.join(parent_components, "leader", "left").select(
            "account", component_id
        )
    return components


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(account_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), account_col).alias("draw"),
            F.col(account_col).alias("account"),
        )

    # Alternate: excluding the account itself merges all of a hub's leaves at once but never contracts an isolated edge.
    min_key = (
        F.min(sort_key("target"))
        if iteration % 2
        else F.least(F.min(sort_key("target")), sort_key("source"))
    )
    return (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(min_key["account"].alias("leader"))
        .toDF("account", "leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    # Deduplicate between the joins: a hub's edges become identical rows that compress too well for skew detection.
    source_mapped = (
        edges.join(representatives.toDF("source", "one"), "source")
        .select("one", "target")
        .distinct()
    )
    both_mapped = source_mapped.join(representatives.toDF("target", "other"), "target")
    endpoints = F.least("one", "other").alias("source"), F.greatest(
        "one", "other"
    ).alias("target")
    return (
        both_mapped.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, rounds: int, damping: float
) -> DataFrame:
    """Run personalised PageRank over the distinct edges of a bipartite graph, from the `account`s in `seeds`.

    No account may be both a source and a target, and the seeds must be sources. Returns each account with
    its degree (`links`), `is_seed` and its `score` after `rounds` iterations. The scores sum to 1, or
    are all 0 if there are no seeds.

    A score is a weighted sum of the probabilities that a random walk from the seeds is at the account after
    0, 1, 2 and more steps. The walk alternates between sources and targets, so each iteration traverses
    the edges in one direction only, and only from the accounts that the walk has reached.
    """
    with scratch_dir(edges.sparkSession, "walk") as tmp_dir:
        return checkpoint_df(_run_pagerank(edges, seeds, rounds, damping, tmp_dir))


def _run_pagerank(
    input_edges: DataFrame, seeds: DataFrame, rounds: int, damping: float, tmp_dir: str
) -> DataFrame:
    accounts = replace_table(_index_accounts(input_edges, seeds), f"{tmp_dir}/accounts")
    account_index = accounts.select("account", "number", "links")
    with_source = input_edges.join(
        account_index.toDF("source", "one", "one_links"), "source"
    )
    indexed_edges = with_source.join(
        account_index.toDF("target", "other", "other_links"), "target"
    )
    edges = replace_table(
        indexed_edges.select("one", "one_links", "other", "other_links"),
        f"{tmp_dir}/edges",
    )
    edges_by_direction = edges.select("one", "one_links", "other"), edges.select(
        "other", "other_links", "one"
    )

    seed_accounts = accounts.filter("is_seed")
    step_probs = [
        seed_accounts.select(
            "number", F.lit(1 / max(1, seed_accounts.count())).alias("chance")
        )
    ]
    for step in range(rounds):
        out_edges = edges_by_direction[step % 2].toDF("number", "links", "next")
        step_probs.append(
            replace_table(
                _propagate_scores(step_probs[-1], out_edges),
                f"{tmp_dir}/step-{step + 1}",
            )
        )

    weights = [(1 - damping) * damping**step for step in range(rounds)] + [
        damping**rounds
    ]
    weighted = (
        probs.withColumn("chance", F.col("chance") * weight)
        for probs, weight in zip(step_probs, weights)
    )
    scores = (
        reduce(DataFrame.union, weighted)
        .groupBy("number")
        .agg(F.sum("chance").alias("score"))
    )
    return accounts.join(scores, "number", "left").fillna({"score": 0.0}).drop("number")


def _index_accounts(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each account a surrogate key, `number`, for cheaper joins. It is stable only once materialised."""
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("account"))
    degrees = endpoints.groupBy("account").agg(row_count().alias("links"))
    flagged = degrees.join(
        seeds.select("account", F.lit(True).alias("is_seed")), "account", "left"
    )
    return flagged.fillna({"is_seed": False}).withColumn(
        "number", F.monotonically_increasing_id()
    )


def _propagate_scores(probs: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate probabilities one step from `number` to `next`, dividing by the out-degree in `links`."""
    contributions = edges.join(probs, "number").groupBy(F.col("next").alias("number"))
    return contributions.agg(F.sum(F.col("chance") / F.col("links")).alias("chance"))
