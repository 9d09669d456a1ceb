"""Convert card export rows to payment records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.exact import rounded_percent
from remitlake.functions.measures import fraud_count, row_count
from remitlake.functions.values import finite, first_match
from remitlake.operators.running import with_running_totals
from remitlake.schemas import CARD_DETAILS

_REQUIRED_NUMERIC_COLUMNS = (
    "original_index",
    "time_offset",
    "v1",
    "amount",
    "class_label",
)

_ORIGIN_EPOCH_S = int(datetime(rules.CARD_YEAR, 1, 1, tzinfo=UTC).timestamp())
_MIN_EPOCH_S = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_S = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())


def first_missing_column() -> Column:
    """Return the name of the first required column that is null or non-finite, or null if the row is loadable."""
    return first_match(
        *[(finite(F.col(name)).isNull(), name) for name in _REQUIRED_NUMERIC_COLUMNS]
    )


def filter_loadable(cards: DataFrame) -> DataFrame:
    """Return rows with a finite value in every required numeric column."""
    return cards.filter(first_missing_column().isNull())


def filter_unloadable(cards: DataFrame) -> DataFrame:
    """Return rows that cannot be loaded, with a rejection `reason`."""
    rejected = cards.filter(first_missing_column().isNotNull())
    return rejected.withColumn(
        "reason", F.concat(F.lit("missing_"), first_missing_column())
    )


def is_card_fraud() -> Column:
    """Return whether a row is labelled as fraud."""
    return F.col("class_label") == 1


def card_fraud_score() -> Column:
    """Return `abs(v1) / 10`, rounded to 4 decimal places."""
    # Round before dividing so floating-point error cannot change how an exact half is rounded.
    return F.round(F.round(F.abs("v1"), 3) / 10, 4)


def chunk_id(index: Column, chunk_size: int) -> Column:
    """Return the chunk id for a row index."""
    return F.call_function(
        "div", index - F.pmod(index, F.lit(chunk_size)), F.lit(chunk_size)
    )


def _payment_time() -> Column:
    offset_seconds = F.col("time_offset").try_cast("bigint")
    is_in_range = offset_seconds.between(
        _MIN_EPOCH_S - _ORIGIN_EPOCH_S, _MAX_EPOCH_S - _ORIGIN_EPOCH_S
    )
    return F.when(
        is_in_range,
        F.date_format(
            F.timestamp_seconds(offset_seconds + _ORIGIN_EPOCH_S),
            "yyyy-MM-dd'T'HH:mm:ss",
        ),
    )


def to_card_payments(
    cards: DataFrame, chunk_size: int = rules.CARD_CHUNK_SIZE
) -> DataFrame:
    """Convert loadable rows to payment records with `chunk` and `folder_date` columns.

    Chunks are assigned round-robin to the twelve monthly folders of the export year, regardless of
    payment timestamps. Amounts are rounded to paise; validating them is left to Silver.
    """
    if chunk_size < 1:
        raise ValueError(f"the chunk size must be positive, not {chunk_size}")
    chunk = chunk_id(F.col("original_index"), chunk_size)
    return filter_loadable(cards).select(
        "original_index",
        *CARD_DETAILS,
        _payment_time().alias("txn_timestamp"),
        F.round("amount", 2).alias("amount"),
        F.lit(rules.CURRENCY).alias("currency"),
        is_card_fraud().alias("is_fraud"),
        card_fraud_score().alias("fraud_score"),
        F.lit(rules.CARD_DATA_SOURCE).alias("data_source"),
        chunk.alias("chunk"),
        F.make_date(
            F.lit(rules.CARD_YEAR), F.pmod(chunk, F.lit(12)) + 1, F.lit(1)
        ).alias("folder_date"),
    )


def summarise_load(cards: DataFrame) -> DataFrame:
    """Return one row counting the export lines read, the records loaded, and the fraud records among those."""
    is_loadable = first_missing_column().isNull()
    return cards.agg(
        row_count().alias("lines_read"),
        F.count_if(is_loadable).alias("records"),
        F.count_if(is_loadable & is_card_fraud()).alias("fraud_count"),
    )


def build_load_manifest(payments: DataFrame) -> DataFrame:
    """Return row count, fraud count and progress per chunk of `to_card_payments`, plus the overall fraud percentage."""
    chunk_stats = payments.groupBy("chunk", "folder_date").agg(
        F.min("original_index").alias("first_index"),
        F.max("original_index").alias("last_index"),
        row_count().alias("records"),
        fraud_count().alias("fraud_count"),
    )
    total_records = F.col("overall_records")
    return with_running_totals(
        chunk_stats, ["chunk"], ["records", "fraud_count"]
    ).select(
        "chunk",
        "first_index",
        "last_index",
        "folder_date",
        "records",
        "fraud_count",
        rounded_percent(F.col("running_records"), total_records, places=1).alias(
            "progress_pct"
        ),
        rounded_percent(F.col("overall_fraud_count"), total_records).alias(
            "load_fraud_pct"
        ),
    )
