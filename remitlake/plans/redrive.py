"""Redrive job that reprocesses quarantined deliveries, for example after a bank is added to the bank list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.values import MICROS_PER_SECOND
from remitlake.operators.alerts import alert_messages
from remitlake.operators.deliveries import is_valid, route, validate
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.schemas import LONG, QUEUE, build_schema
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.files import Files
from remitlake.sources.layout import Lake
from remitlake.streaming import ingest

LEDGER = build_schema(ingest.ROUTES, redrive=LONG)


def redrive_quarantine(
    queue: DataFrame, banks: DataFrame, lake: Lake, rule: VelocityRule = VELOCITY_RULE
) -> DataFrame:
    """Reprocess quarantined deliveries that now pass validation and return the ledger of all redriven deliveries.

    They are routed as ingestion would have routed them with these `banks`, and written to Bronze or the
    fraud alerts under their received date. The `queue` archive supplies the senders' other deliveries
    for the velocity rule. The quarantine and all previous routing decisions are left unchanged.

    Each redrive stages its output before writing anything else. An interrupted redrive is completed
    by the next one, so each delivery is written exactly once.
    """
    spark = queue.sparkSession
    runs_path = f"{lake.state('redrive')}/runs"
    files = Files(spark)

    def commit_run(run_number: int) -> None:
        _write_recovered(
            spark.read.parquet(f"{runs_path}/{run_number}"), lake, run_number
        )
        files.touch(f"{runs_path}/{run_number}/_landed")

    run_number = len(files.find(runs_path, "*/_landed"))
    if files.exists(f"{runs_path}/{run_number}/_staged"):
        commit_run(run_number)
        run_number += 1

    quarantined = tables.read_table_or_empty(
        spark, lake.quarantine("deliveries"), QUEUE
    )
    redriven = tables.read_table_or_empty(spark, lake.audit("redrives"), LEDGER)
    pending = quarantined.join(redriven, "delivery_id", "left_anti")
    with tables.staged(
        validate(pending, banks).filter(is_valid()), "recovered"
    ) as recovered:
        if recovered.isEmpty():
            return redriven
        tables.overwrite(
            _route_recovered(recovered, queue, banks, rule), f"{runs_path}/{run_number}"
        )
    files.touch(f"{runs_path}/{run_number}/_staged")
    commit_run(run_number)
    return tables.read_table(spark, lake.audit("redrives"), LEDGER)


def _route_recovered(
    recovered: DataFrame, queue: DataFrame, banks: DataFrame, rule: VelocityRule
) -> DataFrame:
    """Route recovered deliveries, reading only their time range plus one lookback window from the archive."""
    micros = F.unix_micros("received_at")
    start, end = recovered.agg(
        F.min(micros) - rule.window_s * MICROS_PER_SECOND, F.max(micros)
    ).first()
    archived = queue.filter(
        F.col("received_at").between(
            F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
        )
    )
    valid_archived = (
        validate(archived, banks)
        .filter(is_valid())
        .select("delivery_id", "received_at", "sender_upi_id", "outcome")
    )

    combined = recovered.withColumn("is_recovered", F.lit(True)).unionByName(
        valid_archived.join(recovered, "delivery_id", "left_anti"),
        allowMissingColumns=True,
    )
    return route(combined, rule).filter("is_recovered")


def _write_recovered(routed: DataFrame, lake: Lake, run_number: int) -> None:
    spark = routed.sparkSession
    daily_counts = ingest.rows_per_day(routed)
    run_concurrently(
        spark,
        partial(
            ingest.bronze_store(spark, lake, "redrive").upsert,
            ingest.clean_records(routed),
            run_number,
            daily_counts,
        ),
        partial(
            ingest.fraud_store(spark, lake, "redrive").upsert,
            ingest.fraud_records(routed),
            run_number,
            daily_counts,
        ),
        partial(
            tables.overwrite,
            alert_messages(routed),
            f"{lake.outbox('redrive_alerts')}/redrive={run_number}",
        ),
        partial(
            tables.overwrite,
            routed.select(ingest.ROUTES.names),
            f"{lake.audit('redrives')}/redrive={run_number}",
        ),
    )
