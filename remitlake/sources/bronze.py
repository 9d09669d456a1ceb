"""Bronze layer I/O: JSON Lines files partitioned by `year=/month=/day=`."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.folders import date_in_path, day_partitions
from remitlake.operators.records import parse_lines, select_well_formed_records
from remitlake.schemas import BRONZE_PARTITIONS, COLUMN_TO_JSON_FIELD, PAYMENT
from remitlake.session import configure_session
from remitlake.sources.files import Files
from remitlake.sources.tables import rebalance_for_write, replace_table, staged

# Bronze also includes files outside the day partitions, which would break partition discovery.
# Filters on `folder_date` still prune whole files because the column depends only on the file path.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_REPLACED_IDS_DIR = "_upkeep/replaced"


def _as_lines(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    lines = text_df.select(
        path.alias("object_path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        date_in_path(path).alias("folder_date"),
        F.col("value").alias("line"),
    )
    return lines.filter(_has_content(F.col("line")))


def _has_content(line: Column) -> Column:
    return line.rlike(r"[^ \t]")


def read_lines(
    spark: SparkSession, root: str | list[str], name_pattern: str = "*"
) -> DataFrame:
    """Read the non-blank lines under `root`, with `object_path`, `written_at` and `folder_date`."""
    reader = configure_session(spark).read.options(
        pathGlobFilter=name_pattern, **_RECURSIVE_READ_OPTIONS
    )
    return _as_lines(reader.text(root))


def stream_lines(
    spark: SparkSession, root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as `read_lines`, picking up each new file regardless of its age."""
    reader = configure_session(spark).readStream.options(
        maxFileAge="36500d", **_RECURSIVE_READ_OPTIONS
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _as_lines(reader.text(root))


def announce_replaced(payments: DataFrame, root: str) -> None:
    """Publish the IDs of records replaced or deleted in place, since consumers of `root` read each file only once."""
    payments.select("transaction_id").distinct().write.parquet(
        f"{root}/{_REPLACED_IDS_DIR}/{uuid.uuid4().hex}"
    )


def stream_replaced_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stream the `transaction_id`s published by `announce_replaced`."""
    Files(spark).make_folder(f"{root}/{_REPLACED_IDS_DIR}")
    reader = spark.readStream.schema("transaction_id string").options(
        maxFileAge="36500d", **_RECURSIVE_READ_OPTIONS
    )
    return reader.parquet(f"{root}/{_REPLACED_IDS_DIR}")


def split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode each row's `file_text` into non-blank lines, with the same columns as `read_lines`."""
    lines = files_df.select(
        "object_path",
        "written_at",
        date_in_path(F.col("object_path")).alias("folder_date"),
        F.explode(F.split("file_text", r"[\r\n]")).alias("line"),
    )
    return lines.filter(_has_content(F.col("line")))


def read_bronze(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Read well-formed records from both producers with the unified Bronze schema. Jobs use `parsed_bronze`."""
    return select_well_formed_records(
        parse_lines(read_lines(spark, root, name_pattern))
    )


@contextmanager
def parsed_bronze(
    spark: SparkSession, root: str, quarantine_path: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse Bronze once and yield its well-formed records and quarantined corrupt lines for a `with` block."""
    quarantine_columns = {
        name: F.when(F.col("is_corrupt"), F.col(name))
        for name in ("object_path", "line")
    }
    with staged(
        parse_lines(read_lines(spark, root)).withColumns(quarantine_columns),
        "parsed-bronze",
    ) as parsed_df:
        yield select_well_formed_records(parsed_df), quarantine_corrupt_lines(
            parsed_df, quarantine_path
        )


def to_json_line(records: DataFrame) -> Column:
    """Serialize each record as one JSON line, omitting null columns and columns the producer does not supply."""
    available_columns = [name for name in PAYMENT.names if name in records.columns]
    return F.to_json(
        F.struct(
            *[
                F.col(name).alias(COLUMN_TO_JSON_FIELD[name])
                for name in available_columns
            ]
        )
    )


def write_lines(
    lines: DataFrame,
    root: str,
    mode: str = "overwrite",
    above: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write each `line` to the day partition for its `folder_date`, with one file per task and partition.

    `above` lists additional partition columns that precede year, month and day in the path.
    """
    partition_columns = [*above, *BRONZE_PARTITIONS]
    output_df = lines.withColumns(day_partitions(F.col("folder_date"))).select(
        "line", *partition_columns
    )
    output_df.write.partitionBy(*partition_columns).option(
        "partitionOverwriteMode", "static"
    ).mode(mode).text(root, compression)


def restore_bronze(
    records: DataFrame, root: str, compression: str | None = None
) -> None:
    """Write an extract of Bronze records as a new Bronze layer. Readers infer `compression` from file extensions."""
    lines = rebalance_for_write(records, ["folder_date"]).select(
        "folder_date", to_json_line(records).alias("line")
    )
    write_lines(lines, root, mode="errorifexists", compression=compression)


def quarantine_corrupt_lines(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write and return the lines that are not valid JSON objects, along with their source file paths."""
    return replace_table(
        parsed_df.filter("is_corrupt").select("object_path", "folder_date", "line"),
        path,
    )
