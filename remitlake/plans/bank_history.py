"""The warehouse's SCD Type 2 bank dimension. Payments are matched to a version by transaction date.

Each change to the bank list writes the full history as a new snapshot (`edition`). A snapshot becomes
visible only once it is complete, so an interrupted write leaves the previous one in effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.exact import ExactSum
from remitlake.functions.measures import row_count, sum_counts
from remitlake.schemas import BOOLEAN, DATE, INT, STRING, build_schema
from remitlake.sources import tables
from remitlake.sources.files import Files

BANK_HISTORY = build_schema(
    bank_code=STRING,
    version=INT,
    bank_name=STRING,
    upi_handle=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_listed=BOOLEAN,
)


def read_bank_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all bank versions. Each is valid over [`valid_from`, `valid_to`); a null bound is open-ended."""
    return tables.read_table_or_empty(
        spark, f"{path}/edition={_get_latest_snapshot_id(spark, path)}", BANK_HISTORY
    )


def apply_bank_list(banks: DataFrame, path: str) -> DataFrame:
    """Merge a complete bank list into the stored history and return the result. Idempotent.

    A new code, name or handle starts a version on the row's `effective_date`, but no earlier than the start
    of the version it supersedes. A list without dates, typically the initial load, has no lower validity
    bound. A removed code keeps its version, with `is_listed` set to false.
    """
    spark = banks.sparkSession
    if "effective_date" not in banks.columns:
        banks = banks.withColumn("effective_date", F.lit(None).cast("date"))
    history = read_bank_history(spark, path)
    with tables.cached(_merge_bank_versions(history, banks)) as updated:
        if not updated.filter("version > 1 AND valid_from IS NULL").isEmpty():
            raise ValueError("a bank that changes needs an effective_date")
        if not updated.subtract(history).isEmpty():
            tables.overwrite(
                updated, f"{path}/edition={_get_latest_snapshot_id(spark, path) + 1}"
            )
    return read_bank_history(spark, path)


def with_payment_totals(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Add `transactions` and `total_amount_inr` for each version's validity period, excluding undated payments."""
    txn_date = F.col("transaction_date")
    daily = silver.filter(txn_date.isNotNull()).groupBy("sender_bank_code", txn_date)
    daily = daily.agg(
        row_count().alias("payments"), *ExactSum.of(F.col("amount")).subtotal("amount")
    )
    is_effective = (F.coalesce("valid_from", txn_date) <= txn_date) & (
        F.isnull("valid_to") | (txn_date < F.col("valid_to"))
    )
    joined = history.join(
        daily, (F.col("bank_code") == F.col("sender_bank_code")) & is_effective, "left"
    )
    amount = F.coalesce(
        ExactSum.of_subtotals("amount").total(places=None), F.lit(0.0)
    ).alias("total_amount_inr")
    return joined.groupBy(history.columns).agg(
        sum_counts("payments").alias("transactions"), amount
    )


def _get_latest_snapshot_id(spark: SparkSession, path: str) -> int:
    success_markers = Files(spark).find(path, "edition=*/_SUCCESS")
    return max(
        (
            int(marker.partition("/")[0].removeprefix("edition="))
            for marker in success_markers
        ),
        default=0,
    )


def _merge_bank_versions(history: DataFrame, banks: DataFrame) -> DataFrame:
    attributes = F.struct("bank_name", "upi_handle")
    incoming = banks.select("bank_code", attributes.alias("listed"), "effective_date")
    joined = history.join(incoming, "bank_code", "full").withColumn(
        "is_listed", F.col("listed").isNotNull()
    )

    is_existing = F.col("version").isNotNull()
    start_date = F.greatest("effective_date", "valid_from")
    is_superseded = is_existing & F.isnull("valid_to") & (attributes != F.col("listed"))
    existing_versions = joined.filter(is_existing).withColumn(
        "valid_to", F.when(is_superseded, start_date).otherwise(F.col("valid_to"))
    )
    new_versions = joined.filter(~is_existing | is_superseded).select(
        "bank_code",
        F.coalesce("version", F.lit(0)) + 1,
        "listed.*",
        start_date,
        F.lit(None).cast("date"),
        "is_listed",
    )
    return existing_versions.select(BANK_HISTORY.names).union(new_versions)
