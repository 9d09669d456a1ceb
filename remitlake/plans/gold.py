"""Jobs that write Gold from Silver: full build and incremental refresh."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.exact import rounded_sum
from remitlake.functions.measures import row_count, sum_counts
from remitlake.operators.gold import METRICS, MONTH_KEYS, Metric, shared_subtotals
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.audit import record_run
from remitlake.sources.gold import GoldTables
from remitlake.sources.silver import MergeLog, SilverTable, build_partition_filter
from remitlake.sources.workspace import checkpoint_df


def publish_metric(silver: DataFrame, metric: Metric, gold_path: str) -> DataFrame:
    """Compute one metric from Silver, overwrite its Gold table and return the stored table."""
    gold = GoldTables(silver.sparkSession, gold_path)
    gold.replace(metric, metric.compute(silver))
    return gold.read(metric)


def publish_metrics(
    silver: DataFrame, gold_path: str, metrics: Sequence[Metric] = METRICS
) -> int:
    """Overwrite several Gold tables concurrently and return the number of Silver rows read.

    Silver is scanned twice: once for all additive metrics, and once for the distinct senders.
    """
    spark = silver.sparkSession
    gold = GoldTables(spark, gold_path)

    def publish_additive() -> int:
        subtotals = tables.replace_table(shared_subtotals(silver), gold.subtotals_path)

        def publish_rollup(metric: Metric) -> None:
            gold.replace(metric, metric.roll_up(subtotals, silver))

        rollup_tasks = [
            partial(publish_rollup, metric) for metric in metrics if metric.is_additive
        ]
        (silver_row_count,), *_ = run_concurrently(
            spark, subtotals.agg(sum_counts("rows")).first, *rollup_tasks
        )
        return silver_row_count

    non_additive_tasks = [
        partial(publish_metric, silver, metric, gold_path)
        for metric in metrics
        if not metric.is_additive
    ]
    return run_concurrently(spark, publish_additive, *non_additive_tasks)[0]


def silver_to_gold(
    spark: SparkSession, silver_path: str, gold_path: str, audit_path: str
) -> DataFrame:
    """Rebuild all five Gold tables and return the run's audit rows, one per table."""
    log = MergeLog(spark, silver_path)
    log.require_all_rows()
    gold = GoldTables(spark, gold_path)
    entries = log.entries()
    silver_row_count = publish_metrics(
        SilverTable(spark, silver_path).read(), gold_path
    )
    gold.note_seen(entries - gold.seen())
    totals = reduce(
        DataFrame.union,
        (_compute_table_totals(metric, gold.read(metric)) for metric in METRICS),
    )
    return record_run(
        totals.withColumn("silver_rows", F.lit(silver_row_count).cast("bigint")),
        audit_path,
    )


def _compute_table_totals(metric: Metric, table: DataFrame) -> DataFrame:
    return table.agg(
        F.lit(metric.name).alias("metric_type"),
        row_count().alias("row_count"),
        sum_counts(metric.column_of("rows")).alias("transactions"),
        F.coalesce(rounded_sum(F.col(metric.column_of("amount"))), F.lit(0.0)).alias(
            "value_inr"
        ),
    )


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Incrementally refresh Gold with unprocessed Silver changes.

    After merges and replays, only the affected months are read. Groups whose aggregates changed are
    replaced, or deleted if they are now empty; all other rows are unchanged. A full Silver build triggers
    a full Gold build. Changes are marked as processed last, so an interrupted refresh can simply be
    rerun; any partially written table is rebuilt.
    """
    log = MergeLog(spark, silver_path)
    gold = GoldTables(spark, gold_path)
    log.require_whole()
    pending_entries = log.entries() - gold.seen()
    silver = SilverTable(spark, silver_path).read()
    months = log.changed_months(pending_entries)
    if months is None:
        publish_metrics(silver, gold_path)
    else:
        _refresh_months(gold, silver, months)
    gold.note_seen(pending_entries)


def _refresh_months(gold: GoldTables, silver: DataFrame, months: list[Row]) -> None:
    subtotals = _refresh_subtotals(gold, silver, months)
    is_affected = build_partition_filter(months, MONTH_KEYS)

    def refresh_metric(metric: Metric) -> None:
        if not tables.is_write_complete(gold.spark, gold.folder(metric)):
            gold.replace(metric, metric.roll_up(subtotals, silver))
        elif months:
            stored = gold.read(metric)
            current = metric.roll_up(subtotals, silver.filter(is_affected))
            if not metric.is_additive:
                current = current.unionByName(stored.filter(~is_affected))
            gold.replace(metric, checkpoint_df(_preserve_created_at(stored, current)))

    run_concurrently(
        gold.spark, *[partial(refresh_metric, metric) for metric in METRICS]
    )


def _refresh_subtotals(
    gold: GoldTables, silver: DataFrame, months: list[Row]
) -> DataFrame:
    """Recompute the subtotals for `months` and return the full stored subtotals table."""
    if not tables.is_write_complete(gold.spark, gold.subtotals_path):
        return tables.replace_table(shared_subtotals(silver), gold.subtotals_path)
    is_affected = build_partition_filter(months, MONTH_KEYS)
    recomputed = shared_subtotals(silver.filter(is_affected))
    stored = tables.read_table(gold.spark, gold.subtotals_path, recomputed.schema)
    if not months:
        return stored
    return tables.replace_table(
        checkpoint_df(stored.filter(~is_affected).unionByName(recomputed)),
        gold.subtotals_path,
    )


def _preserve_created_at(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the `current` rows, preserving `created_at` from `stored` for rows that are otherwise unchanged."""
    combined = current.withColumn("is_current", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    merged = combined.groupBy(
        [name for name in stored.columns if name != "created_at"]
    ).agg(
        F.min("created_at").alias("created_at"),
        F.bool_or("is_current").alias("is_current"),
    )
    return merged.filter("is_current").select(stored.columns)
