"""Load Silver into a star schema.

Surrogate keys are hashes of the natural keys, so the fact table is written without dimension
lookups and keys are stable across reloads.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.operators.gold import MONTH_KEYS
from remitlake.session import run_concurrently
from remitlake.sources import tables

# Surrogate key of the unknown member, used for a missing category or an unparseable date.
UNKNOWN_KEY = 0

_FACT_COLUMNS = (
    "transaction_id",
    "event_ts",
    "sender_upi_id",
    "merchant_upi_id",
    "upi_app",
    "city",
    "device_type",
    "status",
    "amount",
    "is_fraud",
    "fraud_score",
    *MONTH_KEYS,
)


@dataclass(frozen=True)
class StarSchema:
    """The stored fact and dimension tables of the star schema."""

    fact_payment: DataFrame
    dim_bank: DataFrame
    dim_merchant: DataFrame
    dim_date: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to all three dimensions."""
        with_bank = self.fact_payment.join(self.dim_bank, "bank_key")
        return with_bank.join(self.dim_merchant, "merchant_key").join(
            self.dim_date, "date_key"
        )


def load_star(
    silver: DataFrame, banks: DataFrame, categories: DataFrame, path: str
) -> StarSchema:
    """Overwrite the fact table and its bank, merchant and date dimensions.

    Every fact row has a match in each dimension: a code missing from the reference data becomes an
    inferred member with null attributes, to be populated by a later load.
    """
    natural_keys = ("sender_bank_code", "merchant_category_code", "transaction_date")
    with tables.staged(
        silver.select(*_FACT_COLUMNS, *natural_keys), "facts"
    ) as payments:
        facts = payments.select(
            _date_key(F.col("transaction_date")).alias("date_key"),
            _code_key(F.col("sender_bank_code")).alias("bank_key"),
            _code_key(F.col("merchant_category_code")).alias("merchant_key"),
            *_FACT_COLUMNS,
        )
        dimensions = {
            "dim_bank": _build_dimension(
                "bank", banks, "bank_code", payments.select("sender_bank_code")
            ),
            "dim_merchant": _build_dimension(
                "merchant",
                categories,
                "mcc_code",
                payments.select("merchant_category_code"),
            ),
            "dim_date": _build_date_dimension(payments.select("partition_year")),
        }
        written_tables = run_concurrently(
            silver.sparkSession,
            partial(tables.replace_table, facts, f"{path}/fact_payment", MONTH_KEYS),
            *[
                partial(tables.replace_table, df, f"{path}/{name}")
                for name, df in dimensions.items()
            ],
        )
    return StarSchema(*written_tables)


def _code_key(code: Column) -> Column:
    return F.when(code.isNull(), UNKNOWN_KEY).otherwise(F.xxhash64(code))


def _date_key(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyyMMdd").cast("int"), F.lit(UNKNOWN_KEY))


def _build_dimension(
    name: str, reference: DataFrame, natural_key: str, fact_codes: DataFrame
) -> DataFrame:
    inferred = (
        fact_codes.toDF(natural_key)
        .distinct()
        .join(reference, natural_key, "left_anti")
    )
    flag_column = f"{name}_is_inferred"
    members = reference.withColumn(flag_column, F.lit(False)).unionByName(
        inferred.withColumn(flag_column, F.lit(True)), allowMissingColumns=True
    )
    return members.select(_code_key(F.col(natural_key)).alias(f"{name}_key"), "*")


def _build_date_dimension(years: DataFrame) -> DataFrame:
    """Build one row per day of the given years, plus the unknown member if any year is null."""
    year = F.col("partition_year")
    date = F.col("calendar_date")
    days = F.sequence(
        F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    )
    return (
        years.distinct()
        .select(F.explode_outer(days).alias("calendar_date"))
        .select(
            _date_key(date).alias("date_key"),
            date,
            F.year(date).alias("year"),
            F.quarter(date).alias("quarter"),
            F.month(date).alias("month"),
            F.dayofmonth(date).alias("day"),
            F.date_format(date, "EEEE").alias("weekday"),
            (F.weekday(date) >= 5).alias("is_weekend"),
        )
    )
