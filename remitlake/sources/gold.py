"""Gold layer I/O: one Parquet table per metric."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.gold import Metric
from remitlake.sources import tables
from remitlake.sources.files import Files


@dataclass(frozen=True)
class GoldTables:
    """Manages the metric tables under one directory and tracks which Silver changes they reflect."""

    spark: SparkSession
    path: str

    @property
    def subtotals_path(self) -> str:
        """Path to the monthly subtotals for additive metrics, which let a refresh skip unchanged months."""
        return f"{self.path}/_upkeep/subtotals"

    def folder(self, metric: Metric) -> str:
        """Return the path to a metric's table."""
        return f"{self.path}/metric={metric.name}"

    def read(self, metric: Metric) -> DataFrame:
        """Read a metric's table."""
        return tables.read_table(self.spark, self.folder(metric), metric.schema)

    def replace(self, metric: Metric, df: DataFrame) -> None:
        """Overwrite a metric's entire table."""
        tables.overwrite(df, self.folder(metric))

    def seen(self) -> set[str]:
        """Return the Silver log entries already applied to all five tables."""
        return set(Files(self.spark).find(f"{self.path}/_upkeep/seen", "*"))

    def note_seen(self, entries: set[str]) -> None:
        """Mark the given Silver log entries as applied to all five tables."""
        files = Files(self.spark)
        for entry in entries:
            files.touch(f"{self.path}/_upkeep/seen/{entry}")
