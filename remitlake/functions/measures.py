"""Payment aggregates shared across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def fraud_count() -> Column:
    """Count payments labelled as fraud. Null labels are treated as not fraud."""
    return F.count_if("is_fraud")


def has_failed() -> Column:
    """Return whether a payment's status is exactly `failed`."""
    return F.col("status") == "failed"


def failed_count() -> Column:
    """Count failed payments."""
    return F.count_if(has_failed())


def amount_if(condition: Column) -> Column:
    """Return the amount if the condition is true, otherwise 0, so a group with no matches sums to 0, not null."""
    return F.when(condition, F.col("amount")).otherwise(0.0)


def sum_counts(count: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no rows."""
    return F.coalesce(F.sum(count), F.lit(0))
