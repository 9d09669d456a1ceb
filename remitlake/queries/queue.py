"""Streaming replays and batch jobs over the payment queue archive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.functions.folders import day_folder
from remitlake.operators.records import parse_lines, parse_payments, with_numeric_amount
from remitlake.plans import notices
from remitlake.queries.staging import (
    load_cards,
    new_lake,
    read_routed_queue,
    read_validated_queue,
)
from remitlake.reports import queue as reports
from remitlake.schemas import BRONZE
from remitlake.session import run_concurrently
from remitlake.sources.bronze import read_lines
from remitlake.sources.extracts import Extracts
from remitlake.sources.layout import Lake
from remitlake.streaming import dead_letters, event_velocity, ingest, monitors, payments
from remitlake.streaming.record_store import is_live_file
from remitlake.streaming.replay import replay_queue


def _replay_queue(
    spark: SparkSession,
    folder: str,
    start: Callable[[DataFrame, DataFrame, Lake], StreamingQuery],
) -> Lake:
    """Replay the full queue archive through a streaming job and return the new lake."""
    extracts = Extracts(spark, folder)
    lake = new_lake(spark)
    replay_queue(
        extracts.queue(), lambda deliveries: start(deliveries, extracts.banks(), lake)
    )
    return lake


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion and return each delivery's route and routing reason."""
    return ingest.read_routes(spark, _replay_queue(spark, folder, ingest.start_ingest))


def ingest_bronze_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion and return the Bronze records, one per clean payment and day."""
    lake = _replay_queue(
        spark, folder, partial(ingest.start_ingest, outputs=["bronze"])
    )
    lines = ingest.bronze_store(spark, lake).read()
    fields = [
        "transaction_id",
        "txn_timestamp",
        "sender_bank_code",
        "sender_upi_id",
        "amount",
        "status",
    ]
    records = with_numeric_amount(parse_payments(lines, "line", fields))
    return records.select(
        day_folder(F.col("folder_date")).alias("folder"),
        *fields,
        F.col("line").alias("payload")
    )


def ingest_fraud_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion and return the fraud alert records, one per flagged payment and day."""
    lake = _replay_queue(
        spark, folder, partial(ingest.start_ingest, outputs=["fraud_alerts"])
    )
    return ingest.read_fraud_payments(spark, lake)


def ingest_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion and return each dead-letter message with its notification count."""
    return dead_letters.read_dead_letters(
        spark, _replay_queue(spark, folder, ingest.start_ingest)
    )


def bronze_union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream and the card history concurrently into Bronze, then read both with a common schema."""
    extracts = Extracts(spark, folder)
    lake = new_lake(spark)
    start_query = partial(
        ingest.start_ingest, banks=extracts.banks(), lake=lake, outputs=["bronze"]
    )
    run_concurrently(
        spark,
        lambda: replay_queue(extracts.queue(), start_query),
        lambda: load_cards(spark, folder, lake),
    )
    producer = (
        F.when(is_live_file(F.col("object_path")), "live")
        .otherwise("history")
        .alias("producer")
    )
    return with_numeric_amount(parse_lines(read_lines(spark, lake.bronze))).select(
        producer, *BRONZE.names
    )


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream's valid payments, keeping the first delivery of each."""
    return payments.read_payments(
        spark, _replay_queue(spark, folder, payments.start_dedup)
    )


def stream_velocity_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the streaming velocity rule using event time."""
    return event_velocity.read_event_velocity(
        spark, _replay_queue(spark, folder, event_velocity.start_event_velocity)
    )


def stream_gold_app_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly per-app metrics maintained by the streaming job."""
    return monitors.read_app_share(
        spark, _replay_queue(spark, folder, monitors.start_app_share)
    )


def stream_bank_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly per-bank failure rates maintained by the streaming job."""
    return monitors.read_bank_failures(
        spark, _replay_queue(spark, folder, monitors.start_bank_failures)
    )


def bank_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outage incidents per bank from the streaming job's hourly failure rates."""
    return reports.bank_outages(stream_bank_failures(spark, folder))


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly rejected-message notifications that the streaming job maintains in the outbox."""
    return monitors.read_reject_notices(
        spark, _replay_queue(spark, folder, monitors.start_reject_monitor)
    )


def ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's validation outcome and first failed rule."""
    return read_validated_queue(spark, folder).select(
        "delivery_id", "transaction_id", "outcome", "reason"
    )


def fraud_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write an alert to the outbox for each flagged delivery."""
    return notices.store_alerts(read_routed_queue(spark, folder), new_lake(spark))


def fraud_batch_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write a fraud summary to the outbox for each queue batch."""
    return notices.store_digests(read_routed_queue(spark, folder), new_lake(spark))


def ingest_batch_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Write each queue batch's counters to the audit table."""
    return notices.store_counters(read_routed_queue(spark, folder), new_lake(spark))


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write messages that never parsed successfully to the dead-letter store."""
    return notices.store_dead_letters(Extracts(spark, folder).queue(), new_lake(spark))


def queue_bronze_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the queue's valid payments against Bronze, reporting matching, missing and conflicting records."""
    return reports.reconcile(
        read_validated_queue(spark, folder), Extracts(spark, folder).bronze()
    )


def queue_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Report queue latency, redeliveries and late payments per hour."""
    return reports.lag_by_hour(Extracts(spark, folder).queue())


def queue_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a compact preview of the first three valid payments."""
    return reports.preview(read_validated_queue(spark, folder))
