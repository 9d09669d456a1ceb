"""Lookup joins against the bank and merchant category dimension tables.

The joins have no broadcast hint: Spark broadcasts a dimension table if it fits within
`spark.sql.autoBroadcastJoinThreshold`, and otherwise uses a shuffle join with adaptive skew handling.
Join keys are unique in both tables and are matched without normalisation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_bank(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Add `bank_name`, `upi_handle` and `bank_known` for each payment's `sender_bank_code`."""
    dimension = banks.select("bank_code", "bank_name", "upi_handle")
    joined = payments.join(
        dimension, F.col("sender_bank_code") == F.col("bank_code"), "left"
    )
    return joined.withColumn("bank_known", F.col("bank_code").isNotNull()).drop(
        "bank_code"
    )


def with_category(payments: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category_name`, `category_tier` and `category_known` for each `merchant_category_code`."""
    dimension = categories.select(
        "mcc_code", "category_name", F.col("merchant_tier").alias("category_tier")
    )
    joined = payments.join(
        dimension, F.col("merchant_category_code") == F.col("mcc_code"), "left"
    )
    return joined.withColumn("category_known", F.col("mcc_code").isNotNull()).drop(
        "mcc_code"
    )


def enrich(payments: DataFrame, banks: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the canonical bank and category names without dropping or duplicating payments."""
    return with_category(with_bank(payments, banks), categories)
