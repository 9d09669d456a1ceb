"""Audit job that traces each delivery and card line to its destination and reconciles the result with the lake.

Dispositions (the `fate` column) are derived from the sources alone. If the stored layers match them
exactly, no records were lost or duplicated in the pipeline.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.values import first_match
from remitlake.operators import cards as card_lines
from remitlake.operators.alerts import last_per_day
from remitlake.operators.copies import (
    deduplicate_keep_earliest,
    split_duplicate_candidates,
)
from remitlake.operators.deliveries import is_valid, route, validate
from remitlake.operators.records import parse_payments
from remitlake.operators.silver import passes_checks
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.schemas import BRONZE, CARD_HISTORY_SCHEMA, QUEUE
from remitlake.sources import tables
from remitlake.sources.bronze import read_bronze
from remitlake.sources.layout import Lake
from remitlake.sources.silver import SilverTable
from remitlake.streaming.ingest import read_fraud_payments

_SOURCE_KEYS = ["producer", "source_id"]
_RECORD_COLUMNS = [
    "transaction_id",
    "folder_date",
    "original_index",
    "txn_timestamp",
    "sender_bank_code",
    "amount",
]

# Number of hash buckets for the first-pass comparison of each layer by row count and checksum.
_NUM_BUCKETS = 1_024


@dataclass(frozen=True)
class AuditResult:
    """The stored audit `trail` and its `disagreements`: records whose stored and expected counts differ."""

    trail: DataFrame
    disagreements: DataFrame


def audit_lake(
    queue: DataFrame,
    cards: DataFrame,
    banks: DataFrame,
    lake: Lake,
    chunk_size: int = rules.CARD_CHUNK_SIZE,
    rule: VelocityRule = VELOCITY_RULE,
) -> AuditResult:
    """Overwrite the audit tables of a lake built from these sources. The data layers are not modified.

    A record's `fate` is the first match among quarantined, fraud_alert, replaced (by a same-day redelivery),
    missing_id, duplicate, rejected and silver. `folder_date` is its Bronze partition, if any.
    """
    spark = queue.sparkSession
    records = _build_delivery_records(queue, banks, rule).unionByName(
        _build_card_records(cards, chunk_size), allowMissingColumns=True
    )
    with tables.staged(records, "sources") as sources, tables.staged(
        _assign_dispositions(sources), "fates"
    ) as dispositions:
        silver_ids = (
            SilverTable(spark, lake.silver)
            .read()
            .select("transaction_id", F.lit(True).alias("id_in_silver"))
        )
        trail = dispositions.join(
            silver_ids.distinct().hint("rebalance"), "transaction_id", "left"
        ).fillna(False)
        folder_date = F.when(_is_in_bronze(), F.col("folder_date")).alias("folder_date")
        trail = trail.select(
            *_SOURCE_KEYS, "transaction_id", "fate", folder_date, "id_in_silver"
        )
        return AuditResult(
            tables.replace_table(trail, lake.audit("trail")),
            tables.replace_table(
                _find_discrepancies(spark, dispositions, lake),
                lake.audit("trail_disagreements"),
            ),
        )


def _is_in_bronze() -> Column:
    return ~F.col("fate").isin("quarantined", "fraud_alert", "replaced")


def _build_delivery_records(
    queue: DataFrame, banks: DataFrame, rule: VelocityRule
) -> DataFrame:
    """Build one record per delivery, setting `fate` if it is not routed to Bronze. Bodies are never shuffled."""
    validated = validate(queue, banks).select(
        "delivery_id", "received_at", "outcome", "reason", "body"
    )
    routed = route(parse_payments(validated, "body").drop("body"), rule, queue)
    disposition = first_match(
        (~is_valid(), "quarantined"), (F.col("route") == "fraud", "fraud_alert")
    )
    lineage_columns = {
        "producer": F.lit("live"),
        "source_id": F.col("delivery_id"),
        "folder_date": F.col("processing_date"),
    }
    return routed.withColumns(lineage_columns).select(
        *_SOURCE_KEYS, disposition.alias("fate"), "received_at", *BRONZE.names
    )


def _build_card_records(cards: DataFrame, chunk_size: int) -> DataFrame:
    loaded = card_lines.to_card_payments(cards, chunk_size).withColumn(
        "amount", F.col("amount").cast("string")
    )
    quarantined = card_lines.filter_unloadable(cards).selectExpr(
        "original_index", "transaction_id", "'quarantined' AS fate"
    )
    lines = loaded.drop("chunk").unionByName(quarantined, allowMissingColumns=True)
    return lines.withColumns(
        {"producer": F.lit("history"), "source_id": F.col("original_index")}
    )


def _assign_dispositions(sources: DataFrame) -> DataFrame:
    """Assign a disposition to every record. Only duplicate candidates go through deduplication."""
    unique, duplicate_candidates = split_duplicate_candidates(sources)
    marked = _mark_replaced(duplicate_candidates)
    earliest = deduplicate_keep_earliest(marked.filter(F.isnull("fate")), *_SOURCE_KEYS)
    checked = marked.join(
        earliest.select(*_SOURCE_KEYS, passes_checks().alias("passes")),
        _SOURCE_KEYS,
        "left",
    )
    disposition = first_match(
        (F.col("fate").isNotNull(), F.col("fate")),
        (F.isnull("transaction_id"), "missing_id"),
        (F.isnull("passes"), "duplicate"),
        (~F.col("passes"), "rejected"),
        otherwise="silver",
    )
    combined = checked.unionByName(unique.withColumn("passes", passes_checks()))
    return combined.select(*_SOURCE_KEYS, *_RECORD_COLUMNS, disposition.alias("fate"))


def _mark_replaced(records: DataFrame) -> DataFrame:
    """Set `fate` to "replaced" for clean deliveries superseded by a later one on the same day."""
    is_clean = (F.col("producer") == "live") & F.isnull("fate")
    clean = records.filter(is_clean).withColumnsRenamed(
        {"source_id": "delivery_id", "folder_date": "processing_date"}
    )
    latest = last_per_day(clean, "producer", "delivery_id").select(
        "producer", "delivery_id", F.lit(True)
    )
    marked = records.join(latest.toDF(*_SOURCE_KEYS, "is_kept"), _SOURCE_KEYS, "left")
    disposition = F.when(is_clean & F.isnull("is_kept"), "replaced").otherwise(
        F.col("fate")
    )
    return marked.withColumn("fate", disposition).drop("is_kept")


def _find_discrepancies(
    spark: SparkSession, dispositions: DataFrame, lake: Lake
) -> DataFrame:
    disposition = F.col("fate")
    deliveries = tables.read_table_or_empty(spark, lake.quarantine("deliveries"), QUEUE)
    lines = tables.read_table_or_empty(
        spark, lake.quarantine("card_lines"), CARD_HISTORY_SCHEMA
    )
    quarantined = deliveries.select(F.lit("live"), "delivery_id").union(
        lines.select(F.lit("history"), "original_index")
    )
    expected_and_stored = {
        "quarantine": (
            dispositions.filter(disposition == "quarantined").select(_SOURCE_KEYS),
            quarantined.toDF(*_SOURCE_KEYS),
        ),
        "fraud_alerts": (
            dispositions.filter(disposition == "fraud_alert")
            .select("transaction_id", "folder_date")
            .distinct(),
            read_fraud_payments(spark, lake).withColumnRenamed(
                "alert_date", "folder_date"
            ),
        ),
        "bronze": (
            dispositions.filter(_is_in_bronze()).select(_RECORD_COLUMNS),
            read_bronze(spark, lake.bronze),
        ),
        "silver": (
            dispositions.filter(disposition == "silver").select(_RECORD_COLUMNS),
            SilverTable(spark, lake.silver)
            .read()
            .withColumn("amount", F.col("amount_text")),
        ),
    }

    def serialise_records(
        layer: str, df: DataFrame, columns: list[str], is_stored: bool
    ) -> DataFrame:
        record = F.to_json(F.struct(*columns)).alias("record")
        return df.select(
            F.lit(layer).alias("layer"), record, F.lit(is_stored).alias("is_stored")
        )

    serialised_dfs = (
        serialise_records(layer, df, expected.columns, df is stored)
        for layer, (expected, stored) in expected_and_stored.items()
        for df in (expected, stored)
    )
    return _find_count_mismatches(reduce(DataFrame.union, serialised_dfs))


def _find_count_mismatches(records: DataFrame) -> DataFrame:
    """Return records whose stored and expected counts differ. Only mismatched buckets are shuffled."""
    record_hash = F.xxhash64("record")
    sign = F.when(F.col("is_stored"), 1).otherwise(-1)
    bucketed = records.withColumn(
        "bucket", F.pmod(F.hash("record"), F.lit(_NUM_BUCKETS))
    )
    # Sum the high and low 32 bits of the hash separately to avoid overflow.
    checksum_terms = (
        F.lit(1),
        F.shiftright(record_hash, 32),
        F.shiftright(F.shiftleft(record_hash, 32), 32),
    )
    has_mismatch = reduce(or_, (F.sum(sign * term) != 0 for term in checksum_terms))
    mismatched_buckets = (
        bucketed.groupBy("layer", "bucket")
        .agg(has_mismatch.alias("differs"))
        .filter("differs")
    )
    candidates = bucketed.join(
        F.broadcast(mismatched_buckets), ["layer", "bucket"], "left_semi"
    )
    counts = F.count_if(~F.col("is_stored")).alias("expected"), F.count_if(
        "is_stored"
    ).alias("stored")
    return (
        candidates.groupBy("layer", "record").agg(*counts).filter("expected <> stored")
    )
