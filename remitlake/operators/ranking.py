"""Row ranking and top-N selection that avoid sending a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.running import with_running_totals


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each value of `keys`, sorted by `order_by`.

    Spark applies the row number limit both before and after the shuffle. Each task therefore
    shuffles one row per key, and a hot key with a third of all rows costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter(F.col("place_in_key") == 1)
        .drop("place_in_key")
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `place`, the 1-based row number when sorted by `order_by`, and `places`, the total row count."""
    counted = with_running_totals(df.withColumn("one", F.lit(1)), order_by, ["one"])
    return counted.drop("one").withColumnsRenamed(
        {"running_one": "place", "overall_one": "places"}
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with the 1-based row number `place` as the first column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
