"""Batch jobs that populate the outbox, audit and dead-letter tables from archived queue deliveries.

Each job returns the stored table. Reruns do not create duplicates, and they update the rows for batches
and messages that have received more deliveries since the last run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators import alerts, deliveries
from remitlake.sources.layout import Lake
from remitlake.sources.tables import append_missing_rows, upsert

_BATCH_BUCKETS = 16


def store_alerts(routed: DataFrame, lake: Lake) -> DataFrame:
    """Write one alert per flagged delivery to the outbox."""
    return append_missing_rows(
        alerts.alert_messages(routed), lake.outbox("archive_alerts"), "delivery_id"
    )


def store_digests(routed: DataFrame, lake: Lake) -> DataFrame:
    """Upsert one fraud summary per queue batch into the outbox."""
    return _upsert_batches(alerts.batch_digests(routed), lake.outbox("archive_digests"))


def store_counters(routed: DataFrame, lake: Lake) -> DataFrame:
    """Upsert each queue batch's counters into the audit table."""
    return _upsert_batches(
        deliveries.compute_batch_counters(routed), lake.audit("archive_counters")
    )


def store_dead_letters(queue: DataFrame, lake: Lake) -> DataFrame:
    """Upsert messages that never parsed successfully, with their raw bodies, partitioned by dead-letter date."""
    dead_letters = deliveries.dead_letters(queue).withColumn(
        "dead_date", F.to_date("dead_at")
    )
    return upsert(dead_letters, lake.dead_letters, "message_id", "dead_date").drop(
        "dead_date"
    )


def _upsert_batches(df: DataFrame, path: str) -> DataFrame:
    bucket = F.pmod(F.hash("batch_id"), F.lit(_BATCH_BUCKETS))
    return upsert(df.withColumn("bucket", bucket), path, "batch_id", "bucket").drop(
        "bucket"
    )
