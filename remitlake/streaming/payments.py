"""Validation and deduplication of payments from the at-least-once queue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.functions.measures import row_count
from remitlake.operators.deliveries import is_valid, validate
from remitlake.schemas import (
    ARRIVAL_ORDER,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from remitlake.sources.layout import Lake
from remitlake.sources.tables import read_table_or_empty
from remitlake.streaming import runtime

PAYMENTS_SCHEMA = build_schema(
    transaction_id=STRING,
    delivery_id=LONG,
    received_at=TIMESTAMP,
    event_ts=TIMESTAMP,
    sender_upi_id=STRING,
    sender_bank_code=STRING,
    amount=DOUBLE,
)


def start_deduplicated_payment_stream(
    deliveries: DataFrame,
    banks: DataFrame,
    columns: Sequence[str],
    batch_handler: runtime.BatchHandler,
    state_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start passing each payment's first valid delivery (ID, arrival columns and `columns`) to `batch_handler`.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all rows of a hot
    key to one task. Instead, the state is just a delivery count per ID, partially aggregated before the
    shuffle. A payment is new if its count in the batch equals its cumulative count. State never expires,
    because a duplicate can arrive arbitrarily late.
    """
    valid_df = validate(deliveries, banks).filter(is_valid())
    running_counts_df = valid_df.groupBy("transaction_id").agg(
        row_count().alias("so_far")
    )
    payloads_df = valid_df.select(
        "transaction_id", F.struct(*ARRIVAL_ORDER, *columns).alias("copy")
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.count("copy") == F.max("so_far")
        payments = batch_df.groupBy("transaction_id").agg(
            F.min("copy").alias("first"), is_new.alias("is_new")
        )
        batch_handler(
            payments.filter("is_new").select("transaction_id", "first.*"), batch_id
        )

    combined_df = payloads_df.unionByName(running_counts_df, allowMissingColumns=True)
    return runtime.start(combined_df, deduplicate_batch, state_path, interval)


def start_dedup(
    deliveries: DataFrame, banks: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start appending each valid payment to the `live_payments` table exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        runtime.write_batch(batch_df, lake.table("live_payments"), batch_id)

    columns = ["event_ts", "sender_upi_id", "sender_bank_code", "amount"]
    return start_deduplicated_payment_stream(
        deliveries, banks, columns, append_batch, lake.state("dedup"), interval
    )


def read_payments(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the deduplicated payments written by `start_dedup`."""
    return read_table_or_empty(spark, lake.table("live_payments"), PAYMENTS_SCHEMA)
