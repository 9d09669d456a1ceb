"""Parquet extracts of the lake's inputs: a directory with one `NAME.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake import schemas
from remitlake.functions.values import finite
from remitlake.sources.bronze import split_files_into_lines
from remitlake.sources.tables import read_table, repartition_for_parallelism


@dataclass(frozen=True)
class Extracts:
    """Reads the tables in an extract directory with their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

    def _read_spread(self, name: str, schema: StructType, unique_key: str) -> DataFrame:
        """Read a table and repartition it for expensive per-row processing.

        With at least one file per two cores, the shuffle is not worth its cost and is skipped.
        """
        df = self._read(name, schema)
        has_enough_files = (
            2 * len(df.inputFiles()) >= self.spark.sparkContext.defaultParallelism
        )
        return df if has_enough_files else repartition_for_parallelism(df, unique_key)

    def bronze(self) -> DataFrame:
        """Read all Bronze records with their partition dates."""
        records = self._read("bronze_payments", schemas.BRONZE)
        return records.withColumn("fraud_score", finite(F.col("fraud_score")))

    def queue(self) -> DataFrame:
        """Read all payment queue deliveries."""
        return self._read_spread("queue_messages", schemas.QUEUE, "delivery_id")

    def bronze_files(self) -> DataFrame:
        """Read the unparsed Bronze files, one row per file."""
        return self._read("bronze_files", schemas.BRONZE_FILES)

    def bronze_lines(self) -> DataFrame:
        """Read the non-blank lines of the unparsed Bronze files."""
        return repartition_for_parallelism(split_files_into_lines(self.bronze_files()))

    def cards(self) -> DataFrame:
        """Read the card export rows."""
        return self._read_spread(
            "card_history", schemas.CARD_HISTORY_SCHEMA, "original_index"
        )

    def banks(self) -> DataFrame:
        """Read the dimension table of valid banks."""
        return self._read("dim_bank", schemas.DIM_BANK_SCHEMA)

    def next_banks(self) -> DataFrame:
        """Read a later full snapshot of the bank dimension, with an effective date for each row."""
        return self._read("dim_bank_next", schemas.DATED_BANK_SCHEMA)

    def categories(self) -> DataFrame:
        """Read the merchant category dimension table."""
        return self._read("dim_merchant", schemas.DIM_MERCHANT_SCHEMA)
