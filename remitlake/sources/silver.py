"""Silver layer I/O: Parquet partitioned by year, month and bank.

The `_upkeep` directory sits alongside the partitions and is ignored by table readers. It stores the state
needed by merges and Gold refreshes: an ID index, the records that failed validation, and a change log.
"""

import string
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.folders import folder_value
from remitlake.operators.sieve import prefilter_by_ids
from remitlake.schemas import (
    BRONZE,
    LONG,
    SILVER,
    SILVER_PARTITIONS,
    STORED_SILVER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from remitlake.session import configure_session
from remitlake.sources import tables
from remitlake.sources.files import Files

BLOCKED_SCHEMA = build_schema(BRONZE, event_ts=TIMESTAMP)
CHANGES_SCHEMA = build_schema(BLOCKED_SCHEMA, change=STRING)
_ID_INDEX_SCHEMA = build_schema(
    fingerprint=LONG, **{key: SILVER[key].dataType for key in SILVER_PARTITIONS}
)

# Spark's partition path encoding: the placeholder for null and the characters it does not escape.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNESCAPED_CHARS = " " + "".join(set(string.punctuation) - set("\"#%'*/:=?\\{[]^"))


def encode_partition_bank(df: DataFrame) -> DataFrame:
    """Set `partition_bank` to the sender bank code, encoded for use as a partition directory name."""
    return df.withColumn("partition_bank", folder_value(F.col("sender_bank_code")))


def restore_partition_bank(
    stored_df: DataFrame, columns: Sequence[str] = tuple(SILVER.names)
) -> DataFrame:
    """Select `columns` with `partition_bank` restored to the original bank code, even if it is not path-safe."""
    return stored_df.withColumn("partition_bank", F.col("sender_bank_code")).select(
        *columns
    )


def build_partition_filter(
    partitions: Iterable[Row], keys: Sequence[str] = SILVER_PARTITIONS
) -> Column:
    """Build a predicate on the partition `keys` that matches `partitions` and prunes all others."""
    partition_values = {
        "/".join("" if row[key] is None else str(row[key]) for key in keys)
        for row in partitions
    }
    return F.concat_ws(
        "/", *[F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    ).isin(*partition_values)


@dataclass(frozen=True)
class SilverTable:
    """Reads and writes a Silver table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the full table. Filters on the partition columns enable partition pruning."""
        return tables.read_table(self.spark, self.path, STORED_SILVER)

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read one month without listing the files of other months."""
        return self._read_folders([self._month_folder(year, month)])

    def read_partitions(self, partitions: Iterable[Row]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        return self._read_folders(
            [self.partition_folder(partition) for partition in partitions]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        files = Files(self.spark)
        if not files.exists(self.path):
            raise FileNotFoundError(f"there is no Silver table at {self.path}")
        if not (existing_paths := [path for path in paths if files.exists(path)]):
            return tables.create_empty_df(self.spark, STORED_SILVER)
        reader = (
            configure_session(self.spark)
            .read.schema(STORED_SILVER)
            .option("basePath", self.path)
        )
        return reader.parquet(*existing_paths).select(STORED_SILVER.names)

    def rows_with(self, ids_df: DataFrame) -> DataFrame:
        """Look up rows by `transaction_id`, reading only the partitions listed for those IDs in the ID index.

        The index is built on first use. It may contain stale entries but never omits an ID's current partition.
        """
        if not tables.is_write_complete(self.spark, self._index_path):
            tables.overwrite(_build_index_entries(self.read()), self._index_path)
        index_df = tables.read_table(self.spark, self._index_path, _ID_INDEX_SCHEMA)
        partitions = collect_partitions(
            index_df.join(
                ids_df,
                F.col("fingerprint") == F.xxhash64("transaction_id"),
                "left_semi",
            )
        )
        return prefilter_by_ids(self.read_partitions(partitions), ids_df).join(
            ids_df, "transaction_id", "left_semi"
        )

    @property
    def _index_path(self) -> str:
        return f"{self.path}/_upkeep/ids"

    def _enter(self, df: DataFrame) -> None:
        """Add rows to the ID index, if it exists, before they are written to the table."""
        if tables.is_write_complete(self.spark, self._index_path):
            _build_index_entries(encode_partition_bank(df)).write.mode(
                "append"
            ).parquet(self._index_path)

    def file_counts(self) -> DataFrame:
        """Return each partition's `sender_bank_code` and `row_count`, plus `files` and `bytes` for files with rows."""
        df = configure_session(self.spark).read.schema(STORED_SILVER).parquet(self.path)
        keys = SILVER_PARTITIONS
        file_stats_df = df.groupBy(
            *keys, "sender_bank_code", "_metadata.file_name", "_metadata.file_size"
        ).count()
        return file_stats_df.groupBy(*keys, "sender_bank_code").agg(
            F.sum("count").alias("row_count"),
            F.count("file_name").alias("files"),
            F.sum("file_size").alias("bytes"),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, including its `_upkeep` directory."""
        tables.overwrite(encode_partition_bank(df), self.path, SILVER_PARTITIONS)

    def replace_month(self, df: DataFrame, year: int, month: int) -> None:
        """Overwrite all partitions of one month. Every row in `df` must belong to that month."""
        self._enter(df)
        month_df = encode_partition_bank(df).drop("partition_year", "partition_month")
        tables.overwrite(month_df, self._month_folder(year, month), ["partition_bank"])

    def replace_partitions(
        self, stored_df: DataFrame, partitions: Iterable[Row], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions in `stored_df` (already encoded for storage) and truncate the rest of `partitions`."""
        non_empty_partitions = collect_partitions(stored_df)
        if non_empty_partitions:
            tables.overwrite_partitions(
                stored_df, self.path, SILVER_PARTITIONS, rebalance
            )
        for empty_partition in set(partitions) - set(non_empty_partitions):
            tables.overwrite(
                stored_df.limit(0).drop(*SILVER_PARTITIONS),
                self.partition_folder(empty_partition),
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table as new files."""
        self._enter(df)
        tables.create_rebalanced_writer(
            encode_partition_bank(df), SILVER_PARTITIONS
        ).mode("append").parquet(self.path)

    def _month_folder(self, year: int, month: int) -> str:
        if not 1 <= month <= 12:
            raise ValueError(f"there is no month {month}")
        return f"{self.path}/partition_year={year:d}/partition_month={month:d}"

    def partition_folder(self, partition: Sequence) -> str:
        """Return the partition path for a year, month and encoded bank value."""
        values = (
            (
                _HIVE_DEFAULT_PARTITION
                if value is None
                else quote(str(value), _UNESCAPED_CHARS)
            )
            for value in partition
        )
        return "/".join(
            [
                self.path,
                *(f"{key}={value}" for key, value in zip(SILVER_PARTITIONS, values)),
            ]
        )


def _build_index_entries(stored_df: DataFrame) -> DataFrame:
    return stored_df.select(
        F.xxhash64("transaction_id").alias("fingerprint"), *SILVER_PARTITIONS
    )


def collect_partitions(
    stored_df: DataFrame, keys: Sequence[str] = SILVER_PARTITIONS
) -> list[Row]:
    """Collect the distinct partition values to the driver. The result is bounded by the table's partition count."""
    return stored_df.select(*keys).distinct().collect()


@dataclass(frozen=True)
class MergeLog:
    """Tracks a Silver table's last full build, subsequent merges and replays, and the records that block IDs.

    A merge is `staged` once all of its output is persisted, and `applied` once it is committed to the table.
    """

    spark: SparkSession
    silver_path: str

    @property
    def blocked_path(self) -> str:
        """Path to records that failed validation. Later records with the same ID must outrank them in deduplication."""
        return f"{self.silver_path}/_upkeep/blocked"

    @property
    def _lifted_path(self) -> str:
        return f"{self.silver_path}/_upkeep/lifted"

    @property
    def remainder_path(self) -> str:
        """Path to the rows retained in the partitions that the latest merge rewrites."""
        return f"{self.silver_path}/_upkeep/remainder"

    @property
    def _merges_path(self) -> str:
        return f"{self.silver_path}/_upkeep/merges"

    @property
    def _rewrites_path(self) -> str:
        return f"{self.silver_path}/_upkeep/rewrites"

    def blockers(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return the active blocking records, optionally filtered to the given `transaction_id`s."""

        def read_records(path: str) -> DataFrame:
            records = tables.read_table_or_empty(self.spark, path, BLOCKED_SCHEMA)
            return (
                records
                if ids_df is None
                else records.join(ids_df, "transaction_id", "left_semi")
            )

        blocked_df = read_records(self.blocked_path)
        return (
            blocked_df.exceptAll(read_records(self._lifted_path))
            if Files(self.spark).exists(self._lifted_path)
            else blocked_df
        )

    def lift(self, blockers_df: DataFrame) -> None:
        """Write tombstones for blocking records. Each cancels one stored copy, so a re-added record blocks again."""
        blockers_df.write.mode("append").parquet(self._lifted_path)

    def new_merge(self) -> str:
        """Generate a merge ID that is unique even across full builds."""
        return f"merge-{uuid.uuid4().hex}"

    def changes_path(self, merge_id: str) -> str:
        """Return the path to the records that a merge added and removed."""
        return f"{self._merges_path}/{merge_id}"

    def mark(self, merge_id: str, state: str) -> None:
        """Write a marker file recording that a merge has reached `state`."""
        Files(self.spark).touch(f"{self.changes_path(merge_id)}/_{state}")

    def merges(self, state: str) -> set[str]:
        """Return the IDs of merges that have reached `state`."""
        return {
            marker.partition("/")[0]
            for marker in Files(self.spark).find(self._merges_path, f"*/_{state}")
        }

    def changes(self, merge_ids: Iterable[str]) -> DataFrame:
        """Read the change records of the given merges."""
        paths = [self.changes_path(merge_id) for merge_id in sorted(merge_ids)]
        return (
            self.spark.read.schema(CHANGES_SCHEMA).parquet(*paths)
            if paths
            else tables.create_empty_df(self.spark, CHANGES_SCHEMA)
        )

    def interrupted(self) -> set[str]:
        """Return the IDs of merges that were staged but not fully applied."""
        return self.merges("staged") - self.merges("applied")

    def require_all_rows(self) -> None:
        """Raise unless the table's data is fully written. This check is sufficient for read-only jobs."""
        self._require_no_open_merge()
        if not tables.is_write_complete(self.spark, self.silver_path):
            raise RuntimeError(
                f"the build of {self.silver_path} has not finished; run it again"
            )

    def _require_no_open_merge(self) -> None:
        if self.interrupted():
            raise RuntimeError(
                f"a merge into {self.silver_path} has not finished; the next merge completes it"
            )

    def require_whole(self) -> None:
        """Raise if a build or merge is incomplete, since continuing would silently produce incorrect results."""
        self._require_no_open_merge()
        has_rows = Files(self.spark).find(self.silver_path, f"{SILVER_PARTITIONS[0]}=*")
        if has_rows and all(entry.startswith("replay-") for entry in self.entries()):
            raise RuntimeError(
                f"the build of {self.silver_path} has not finished; run it again"
            )

    def note_build(self) -> None:
        """Record that a full build has written both the table and its blocking records."""
        Files(self.spark).touch(f"{self._rewrites_path}/build-{uuid.uuid4().hex}")

    def note_replay(self, year: int, month: int) -> None:
        """Record that a replay overwrote the given month."""
        Files(self.spark).touch(
            f"{self._rewrites_path}/replay-{year:d}-{month:d}-{uuid.uuid4().hex}"
        )

    def entries(self) -> set[str]:
        """Return the log entry names of the build and all completed merges and replays."""
        return self.merges("applied") | set(
            Files(self.spark).find(self._rewrites_path, "*")
        )

    def changed_months(self, entries: set[str]) -> list[Row] | None:
        """Return the months that `entries` may have changed, or None (all months) if any entry is a full build."""
        if any(entry.startswith("build-") for entry in entries):
            return None
        replays = {entry for entry in entries if entry.startswith("replay-")}
        merged_months = (
            self.changes(entries - replays)
            .select(F.year("event_ts"), F.month("event_ts"))
            .distinct()
            .collect()
        )
        months = {
            *map(tuple, merged_months),
            *(tuple(map(int, replay.split("-")[1:3])) for replay in replays),
        }
        return [
            Row(partition_year=year, partition_month=month) for year, month in months
        ]
