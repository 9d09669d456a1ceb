"""Shared streaming utilities: query startup and idempotent micro-batch writes.

Spark replays a micro-batch if the job stopped before the batch was committed. Every write is
therefore keyed by the batch ID (`number`) and overwrites the output of any earlier attempt.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from remitlake.schemas import LONG, STRING, build_schema
from remitlake.session import temporary_settings
from remitlake.sources import tables
from remitlake.sources.files import Files

BatchHandler = Callable[[DataFrame, int], None]

# Every 16th journal entry compacts the last 16 entries, every 256th the last 256, and so on.
# Changing this value breaks existing journals.
COMPACT_EVERY = 16

# State is stored off-heap in RocksDB; tracking its row count would add a read to every write. State
# changes are emitted immediately, so no-data micro-batches are unnecessary.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    state_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to `batch_handler`, resuming from the job's checkpoint.

    With a trigger `interval`, such as "1 minute", the query keeps running. Without one, it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    with temporary_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.option("checkpointLocation", f"{state_path}/checkpoint").start()


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Write a micro-batch to its own partition of a table."""
    tables.overwrite(rows, f"{path}/micro_batch={number}")


@dataclass(frozen=True)
class WorkingCopy:
    """An intermediate result materialized for reuse within a micro-batch and by the next one.

    Batches alternate between two directories. This bounds storage while letting a replayed batch
    read the previous batch's output.
    """

    spark: SparkSession
    path: str

    def store(self, rows: DataFrame, number: int) -> DataFrame:
        """Materialize a batch's rows and read them back."""
        tables.materialize_working_table(rows, self._folder(number))
        return tables.read_table(self.spark, self._folder(number), rows.schema)

    def before(self, number: int, schema: StructType, spark: SparkSession) -> DataFrame:
        """Read the `schema` columns stored by the batch before `number`. The result is empty for the first batch."""
        return (
            tables.read_table(spark, self._folder(number - 1), schema)
            if number
            else tables.create_empty_df(spark, schema)
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{'odd' if number % 2 else 'even'}"


@dataclass(frozen=True)
class Journal:
    """A log of micro-batch results partitioned by `period` (such as a day), with one entry per period and batch.

    A journal stores either running totals, via `add_up`, or append-only rows, via `append`.
    """

    spark: SparkSession
    path: str

    def add_up(
        self,
        rows: DataFrame,
        number: int,
        merge_subtotals: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Update and return the running totals for the periods in `rows`, which is expected to be small.

        `merge_subtotals` must aggregate rows into the same columns. Only each period's latest totals are read.
        """
        with tables.cached(rows):
            periods = [row.period for row in rows.select("period").distinct().collect()]
            previous_df = self._read(
                periods, number - 1, _select_latest_entry, rows.schema
            )
            self._write(
                merge_subtotals(rows.unionByName(previous_df)).to(
                    rows.schema.toNullable()
                ),
                number,
            )
        return self._read(periods, number, _select_latest_entry, rows.schema)

    def append(self, rows: DataFrame, number: int, periods: Iterable[str]) -> None:
        """Append a batch's rows, which must belong to `periods`.

        Earlier entries are periodically compacted into the new one, so reading a period written by
        a thousand batches scans only a few dozen directories.
        """
        rows = rows.withColumn("added_in", F.lit(number).cast("long"))
        self._write(
            rows.unionByName(
                self._read(periods, number - 1, _select_entries_to_compact, rows.schema)
            ),
            number,
        )

    def appended(
        self, periods: Iterable[str], max_batch_id: int, schema: StructType
    ) -> DataFrame:
        """Read the rows appended to `periods` through `max_batch_id`, with their `period` and `added_in` batch ID."""
        return self._read(
            periods,
            max_batch_id,
            _select_covering_entries,
            build_schema(schema, added_in=LONG),
        )

    def _write(self, rows: DataFrame, number: int) -> None:
        tables.overwrite_partitions(
            rows.withColumn("micro_batch", F.lit(number)),
            self.path,
            ["period", "micro_batch"],
        )

    def _read(
        self,
        periods: Iterable[str],
        max_batch_id: int,
        select_entries: Callable[[int], set],
        schema: StructType,
    ) -> DataFrame:
        """Read each period's entries through `max_batch_id` at the 1-based positions returned by `select_entries`."""
        files, entry_dirs = Files(self.spark), []
        for period in periods:
            period_dir = f"{self.path}/period={period}"
            stored_ids = (
                int(name.removeprefix("micro_batch="))
                for name in files.find(period_dir, "micro_batch=*")
            )
            batch_ids = sorted(
                batch_id for batch_id in stored_ids if batch_id <= max_batch_id
            )
            entry_dirs += [
                f"{period_dir}/micro_batch={batch_ids[position - 1]}"
                for position in select_entries(len(batch_ids))
            ]
        stored_schema = build_schema(schema, period=STRING, micro_batch=LONG)
        reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
        return (
            reader.parquet(*entry_dirs)
            if entry_dirs
            else tables.create_empty_df(self.spark, stored_schema)
        ).drop("micro_batch")


def _select_latest_entry(entries: int) -> set[int]:
    return {entries} if entries else set()


def _select_covering_entries(entries: int) -> set[int]:
    """Return the positions of the entries that together contain every row exactly once."""
    positions, span = set(), 1
    while entries:
        if entries % (span * COMPACT_EVERY):
            positions.add(entries)
            entries -= span
        else:
            span *= COMPACT_EVERY
    return positions


def _select_entries_to_compact(entries: int) -> set[int]:
    """Return the positions of the entries to compact into the next entry."""
    return _select_covering_entries(entries) - _select_covering_entries(entries + 1)
