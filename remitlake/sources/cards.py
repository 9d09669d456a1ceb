"""Card export I/O: CSV with a header and one historical payment per row."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.measures import row_count
from remitlake.operators.running import with_running_totals
from remitlake.schemas import CARD_COMPONENTS, CARD_HISTORY_SCHEMA, STRING, build_schema
from remitlake.session import configure_session
from remitlake.sources.tables import staged

# Maps each column name to its CSV header name.
_COLUMN_TO_HEADER = {
    **{name: name for name in CARD_HISTORY_SCHEMA.names},
    "time_offset": "Time",
    "amount": "Amount",
    "class_label": "Class",
    **{component: component.upper() for component in CARD_COMPONENTS},
}
_REQUIRED_HEADERS = ("Time", "V1", "Amount", "Class")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def parsed_card_export(
    spark: SparkSession, path: str, multiline: bool = False
) -> Iterator[DataFrame]:
    """Parse the export once and yield the result for a `with` block.

    Empty or unparseable fields become null; quoted empty fields become empty strings. Columns are matched by
    header name: unknown columns are ignored and missing columns are null. If `original_index` is missing,
    rows are numbered from 0 across all files in file name order. All files must have the same header.
    Set `multiline` if quoted fields may contain line breaks; each file is then read by a single task.
    """
    # Spark reads a quoted empty field as null unless `nullValue` is set to another string.
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\0",
        "enforceSchema": False,
        "multiLine": multiline,
    }
    header = configure_session(spark).read.options(**options).csv(path).columns
    if missing_headers := [name for name in _REQUIRED_HEADERS if name not in header]:
        raise ValueError(
            f"the header of the card export {path} lacks {', '.join(missing_headers)}"
        )

    types = {
        _COLUMN_TO_HEADER[field.name]: field.dataType for field in CARD_HISTORY_SCHEMA
    }
    raw_df = spark.read.options(**options).csv(
        path, build_schema(**{name: types.get(name, STRING) for name in header})
    )
    columns = [
        (F.col(name) if name in header else F.lit(None).cast(types[name])).alias(column)
        for column, name in _COLUMN_TO_HEADER.items()
    ]
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    position_columns = (
        []
        if "original_index" in header
        else [file_split, F.monotonically_increasing_id().alias("place")]
    )
    with staged(raw_df.select(*columns, *position_columns), "cards") as cards_df:
        if not position_columns:
            yield cards_df
            return
        with staged(_compute_split_offsets(cards_df), "card-splits") as offsets_df:
            indexed_df = cards_df.join(offsets_df, "split").withColumn(
                "original_index", F.col("place") + F.col("shift")
            )
            yield indexed_df.select(CARD_HISTORY_SCHEMA.names)


def _compute_split_offsets(cards_df: DataFrame) -> DataFrame:
    """Compute the offset that maps each file split's consecutive `place` values to global row indexes."""
    splits_df = cards_df.groupBy("split").agg(
        row_count().alias("lines"), F.min("place").alias("first_place")
    )
    running_totals_df = with_running_totals(splits_df, ["split"], ["lines"])
    return running_totals_df.selectExpr(
        "split", "running_lines - lines - first_place AS shift"
    )


def write_card_export(
    cards_df: DataFrame,
    path: str,
    columns: Sequence[str] = tuple(CARD_HISTORY_SCHEMA.names),
    compression: str | None = None,
) -> None:
    """Write the given `columns` in the card export format, for example to reload repaired rows."""
    export_df = cards_df.select(
        [F.col(name).alias(_COLUMN_TO_HEADER[name]) for name in columns]
    )
    export_df.write.options(**_CSV_OPTIONS).csv(path, compression=compression)
