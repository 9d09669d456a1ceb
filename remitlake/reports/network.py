"""Fraud reports based on the sender-merchant payment graph.

An account is keyed by side (`sender` or `merchant`) and UPI ID, so an ID seen on both sides is two accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import row_count
from remitlake.operators.graph import connected_components, personalized_pagerank
from remitlake.sources.tables import staged
from remitlake.sources.workspace import checkpoint_df

# An account's vertex key is its UPI ID with a one-letter prefix for its side.
_SENDER, _MERCHANT = "s", "m"


def _build_edges(payments: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate payments into one edge per sender (`source`) and merchant (`target`) pair."""
    pairs = payments.dropna(subset=["sender_upi_id", "merchant_upi_id"]).groupBy(
        F.concat(F.lit(_SENDER), "sender_upi_id").alias("source"),
        F.concat(F.lit(_MERCHANT), "merchant_upi_id").alias("target"),
    )
    return pairs.agg(*measures)


def _decode_account_keys(accounts: DataFrame) -> DataFrame:
    side = F.when(F.col("account").startswith(_SENDER), "sender").otherwise("merchant")
    return accounts.select(
        side.alias("side"), F.substr("account", F.lit(2)).alias("upi_id"), "*"
    )


def fraud_rings(silver: DataFrame) -> DataFrame:
    """Return every account involved in a fraudulent payment, with its fraud ring.

    A ring is a connected component of the fraudulent payment graph, identified by its smallest sender UPI ID.
    """
    fraud_edges = _build_edges(
        silver.filter("is_fraud"),
        row_count().alias("payments"),
        F.sum("amount").alias("amount"),
    )
    with staged(fraud_edges, "links") as edges:
        sender_totals = edges.groupBy(F.col("source").alias("account")).agg(
            F.sum("payments").alias("payments"), F.sum("amount").alias("amount")
        )
        members = checkpoint_df(
            _decode_account_keys(connected_components(edges)).join(
                sender_totals, "account", "left"
            )
        )

    is_sender = F.col("side") == "sender"
    rings = members.groupBy("component").agg(
        F.min(F.when(is_sender, F.col("upi_id"))).alias("ring_id"),
        F.count_if(is_sender).alias("ring_senders"),
        F.count_if(~is_sender).alias("ring_merchants"),
        F.sum("payments").alias("ring_payments"),
        F.sum("amount").alias("ring_amount_inr"),
    )
    # One ring may hold most accounts. Rebalancing enables skew join handling, which Spark skips against an aggregate.
    return (
        members.select("component", "side", "upi_id")
        .join(rings.hint("rebalance"), "component")
        .drop("component")
    )


def propagate_risk(
    silver: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each account's `risk` using personalized PageRank over all payments, seeded with known fraud senders."""
    with staged(
        _build_edges(silver, F.bool_or("is_fraud").alias("has_fraud")), "links"
    ) as edges:
        seeds = (
            edges.filter("has_fraud")
            .select(F.col("source").alias("account"))
            .distinct()
        )
        scores = _decode_account_keys(
            personalized_pagerank(edges, seeds, iterations, damping)
        )
    return scores.select(
        "side",
        "upi_id",
        "links",
        F.col("is_seed").alias("is_source"),
        F.col("score").alias("risk"),
    )
