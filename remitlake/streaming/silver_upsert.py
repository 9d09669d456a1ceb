"""Incremental upserts from incoming Bronze files into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.plans.merge import merge_lines, rebuild_payments
from remitlake.sources.bronze import read_bronze, stream_lines, stream_replaced_ids
from remitlake.sources.files import Files
from remitlake.sources.layout import Lake
from remitlake.sources.tables import cached
from remitlake.streaming import runtime


def start_silver_upsert(
    spark: SparkSession,
    lake: Lake,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start merging new Bronze files into Silver. The merge is idempotent and independent of file order.

    Payments whose records were overwritten by ingestion or a card load are rebuilt from Bronze.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.filter(F.col("line").isNotNull()).drop("transaction_id")
        merge_lines(
            lines_df,
            lake.silver,
            f"{lake.quarantine('bronze_lines')}/micro_batch={batch_id}",
        )
        with cached(batch_df.select("transaction_id").dropna()) as replaced_ids_df:
            if not replaced_ids_df.isEmpty():
                rebuild_payments(
                    replaced_ids_df, read_bronze(spark, lake.bronze), lake.silver
                )

    for layer in (lake.bronze, lake.silver):
        Files(spark).make_folder(layer)
    changes_df = stream_lines(spark, lake.bronze, max_files_per_batch)
    changes_df = changes_df.unionByName(
        stream_replaced_ids(spark, lake.bronze), allowMissingColumns=True
    )
    return runtime.start(changes_df, merge_batch, lake.state("silver_upsert"), interval)
