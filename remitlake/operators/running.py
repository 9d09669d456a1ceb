"""Global running totals that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.sources.workspace import checkpoint_df


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `running_NAME` and `overall_NAME` for each integer column in `value_cols`.

    The running total includes the current row. Rows are range-partitioned by `order_by`, and each partition
    is summed independently and offset by the totals of the preceding ones. The partitioned data is
    checkpointed because range boundaries are sampled and both passes must see the same ones.
    """
    partitioned = checkpoint_df(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )

    # One row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    partition_sums = partitioned.groupBy("range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    cumulative_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    overall_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sums.select(
        "range",
        *[
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"running_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(overall_window).alias(f"overall_{name}")
            for name in value_cols
        ],
    )

    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(window)
        for name in value_cols
    }
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumns(totals)
        .drop("range")
    )
