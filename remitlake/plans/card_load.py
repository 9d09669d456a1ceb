"""Batch job that loads a card export into Bronze."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.operators.cards import (
    to_card_payments,
    chunk_id,
    summarise_load,
    filter_unloadable,
)
from remitlake.operators.records import with_numeric_amount
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.audit import record_run
from remitlake.sources.bronze import announce_replaced, to_json_line, read_bronze
from remitlake.sources.cards import parsed_card_export
from remitlake.sources.day_files import RECORDS_PER_FILE, OwnFiles
from remitlake.sources.layout import Lake

# Chunks are assigned round-robin to twelve partitions, so this many lines fill about one file in each.
_LINES_PER_ROTATION = 12 * RECORDS_PER_FILE


def load_card_export(
    spark: SparkSession,
    export_path: str,
    lake: Lake,
    chunk_size: int = rules.CARD_CHUNK_SIZE,
    name: str = "cards",
    multiline: bool = False,
) -> DataFrame:
    """Load a CSV export into Bronze and return the run's audit row.

    Output files are tagged with the load's `name`. A rerun overwrites only those files, regardless of
    the export or chunk size. Lines missing a required numeric field are quarantined.
    """
    load_files = _get_load_files(spark, lake, name)
    with parsed_card_export(
        spark, export_path, multiline
    ) as cards, ExitStack() as stack:
        if load_files.paths():
            previous_ids = read_card_load(spark, lake, name).select("transaction_id")
            affected_ids = stack.enter_context(
                tables.staged(previous_ids, "reloaded")
            ).union(cards.select("transaction_id"))
            stack.callback(announce_replaced, affected_ids, lake.bronze)

        payments = to_card_payments(cards, chunk_size)
        file_number = chunk_id(F.col("original_index"), _LINES_PER_ROTATION)
        run_concurrently(
            spark,
            lambda: load_files.replace(
                payments.withColumns(
                    {"file_number": file_number, "line": to_json_line(payments)}
                )
            ),
            lambda: tables.overwrite(
                filter_unloadable(cards), f"{lake.quarantine('card_lines')}/load={name}"
            ),
        )
        return record_run(
            summarise_load(cards).withColumn("load", F.lit(name)),
            lake.audit("card_load"),
        )


def read_card_load(spark: SparkSession, lake: Lake, name: str = "cards") -> DataFrame:
    """Read the Bronze records written by the named load."""
    return read_bronze(spark, lake.bronze, _get_load_files(spark, lake, name).pattern)


def read_loaded_payments(
    spark: SparkSession, lake: Lake, chunk_size: int = rules.CARD_CHUNK_SIZE
) -> DataFrame:
    """Read the default card load's records with a numeric amount and a `chunk` column."""
    records = with_numeric_amount(read_card_load(spark, lake))
    return records.withColumn("chunk", chunk_id(F.col("original_index"), chunk_size))


def _get_load_files(spark: SparkSession, lake: Lake, name: str) -> OwnFiles:
    return OwnFiles(
        spark, lake.bronze, lake.state("card_load"), "export", name, lake.json_suffix
    )
