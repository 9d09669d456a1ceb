"""Consistency checks between lake layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.copies import build_ranked_struct, deduplicate_records
from remitlake.operators.gold import METRICS, MONTH_KEYS, Metric, shared_subtotals
from remitlake.operators.silver import to_bronze_records, passes_checks
from remitlake.sources.gold import GoldTables
from remitlake.sources.workspace import checkpoint_df


def silver_drift(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report for each month whether stored Silver exactly matches a full rebuild from Bronze (`is_current`).

    Stale months need a replay. The two sides are compared by row count and a checksum over all record
    columns, so stored Silver is neither joined nor shuffled. On the Bronze side, only duplicated payments
    are shuffled. `bronze` should be backed by Parquet or cached.
    """

    def compute_checksums(records: DataFrame, is_stored: bool) -> DataFrame:
        row_hash = F.xxhash64("transaction_id", build_ranked_struct())
        columns = F.year("event_ts"), F.month("event_ts"), row_hash, F.lit(is_stored)
        return records.select(*columns).toDF(*MONTH_KEYS, "digest", "is_stored")

    expected = deduplicate_records(bronze).filter(passes_checks())
    checksums = compute_checksums(to_bronze_records(silver), is_stored=True).union(
        compute_checksums(expected, is_stored=False)
    )
    stored_count = F.count_if("is_stored")
    expected_count = F.count_if(~F.col("is_stored"))
    return checksums.groupBy(*MONTH_KEYS).agg(
        stored_count.alias("stored_rows"),
        expected_count.alias("expected_rows"),
        ((stored_count == expected_count) & (F.bit_xor("digest") == 0)).alias(
            "is_current"
        ),
    )


def gold_drift(silver: DataFrame, gold: GoldTables) -> DataFrame:
    """Count the current, outdated, missing and surplus groups in each stored Gold table relative to Silver.

    After a full build or a refresh, every group is current. Any mismatch means that dashboards
    are stale, for example after merges or a month replay.
    """
    subtotals = checkpoint_df(shared_subtotals(silver))
    comparisons = (
        _compare_metric(metric, gold.read(metric), metric.roll_up(subtotals, silver))
        for metric in METRICS
    )
    return reduce(DataFrame.union, comparisons)


def _compare_metric(
    metric: Metric, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    measures = F.struct(*metric.measures)
    combined = stored.select(*metric.keys, measures.alias("stored")).unionByName(
        expected.select(*metric.keys, measures.alias("current")),
        allowMissingColumns=True,
    )
    groups = combined.groupBy(*metric.keys).agg(
        F.max("stored").alias("stored"), F.max("current").alias("current")
    )
    return groups.agg(
        F.lit(metric.name).alias("metric_type"),
        F.count_if(F.col("stored") == F.col("current")).alias("current_groups"),
        F.count_if(F.col("stored") != F.col("current")).alias("outdated_groups"),
        F.count_if(F.isnull("stored")).alias("missing_groups"),
        F.count_if(F.isnull("current")).alias("surplus_groups"),
    )
