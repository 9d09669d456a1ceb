"""Queries that build, refresh and report on Gold, plus end-to-end pipeline queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators import gold as metrics
from remitlake.operators.records import parse_lines, select_well_formed_records
from remitlake.operators.silver import silver_rows
from remitlake.plans import gold as jobs
from remitlake.plans.audit_trail import audit_lake
from remitlake.plans.lake_run import LakeRun
from remitlake.plans.merge import merge_lines
from remitlake.plans.silver import write_silver
from remitlake.queries.staging import (
    card_export,
    create_lake_with_silver,
    new_lake,
    queue_folder,
    derive_silver,
    generate_unique_prefix,
)
from remitlake.reports import business, consistency
from remitlake.session import run_concurrently
from remitlake.sources.audit import new_run_id
from remitlake.sources.bronze import restore_bronze
from remitlake.sources.catalog import LakeCatalog
from remitlake.sources.extracts import Extracts
from remitlake.sources.gold import GoldTables
from remitlake.sources.layout import GZIPPED_JSON, Lake
from remitlake.sources.silver import SilverTable
from remitlake.sources.tables import staged
from remitlake.sources.workspace import checkpoint_df

_METADATA_COLUMNS = ("metric_type", "created_at")


def _publish_metric(
    spark: SparkSession, folder: str, metric: metrics.Metric
) -> DataFrame:
    return jobs.publish_metric(
        derive_silver(spark, folder), metric, new_lake(spark).gold
    )


def gold_daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Publish GMV and fraud metrics per merchant category and month."""
    return _publish_metric(spark, folder, metrics.DAILY_GMV)


def gold_bank_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish volume, failure rate and fraud rate per bank and month."""
    return _publish_metric(spark, folder, metrics.BANK_PERFORMANCE)


def gold_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish fraud count, amount and average score per city, merchant category and app."""
    return _publish_metric(spark, folder, metrics.FRAUD_SUMMARY)


def gold_upi_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Publish payment count, total value, fraud metrics and distinct senders per app and month."""
    return _publish_metric(spark, folder, metrics.UPI_MARKET_SHARE)


def gold_amount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Publish payment metrics per amount bucket, merchant category and calendar month."""
    return _publish_metric(spark, folder, metrics.AMOUNT_DISTRIBUTION)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all five Gold tables from the Silver table and return per-table totals."""
    lake = create_lake_with_silver(spark, folder)
    run_metrics = jobs.silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    return run_metrics.select("metric_type", "row_count", "transactions", "value_inr")


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold, merge new files into Silver, refresh Gold and return its market share table."""
    extracts = Extracts(spark, folder)
    lake = new_lake(spark)
    write_silver(extracts.bronze(), lake.silver)
    jobs.silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    merge_lines(extracts.bronze_lines(), lake.silver, lake.quarantine("bronze_lines"))
    jobs.refresh_gold(spark, lake.silver, lake.gold)
    return (
        GoldTables(spark, lake.gold)
        .read(metrics.UPI_MARKET_SHARE)
        .drop(*_METADATA_COLUMNS)
    )


def gold_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each published Gold table with a recomputation that includes newly arrived files."""
    extracts = Extracts(spark, folder)
    gold = GoldTables(spark, new_lake(spark).gold)
    jobs.publish_metrics(derive_silver(spark, folder), gold.path)
    with staged(
        select_well_formed_records(parse_lines(extracts.bronze_lines())), "arrived"
    ) as new_rows:
        return checkpoint_df(
            consistency.gold_drift(
                silver_rows(extracts.bronze().unionByName(new_rows)), gold
            )
        )


def gold_app_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the rows of the published market share table by payment count."""
    gold = GoldTables(spark, new_lake(spark).gold)
    jobs.publish_metric(
        derive_silver(spark, folder), metrics.UPI_MARKET_SHARE, gold.path
    )
    return business.app_ranking(gold)


def gold_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build one dashboard row per month from three published Gold tables."""
    gold = GoldTables(spark, new_lake(spark).gold)
    required_metrics = (
        metrics.DAILY_GMV,
        metrics.BANK_PERFORMANCE,
        metrics.UPI_MARKET_SHARE,
    )
    jobs.publish_metrics(derive_silver(spark, folder), gold.path, required_metrics)
    return business.monthly_scorecard(gold)


def lake_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register all three layers, and return a catalog summary for each table."""
    lake = create_lake_with_silver(spark, folder)
    run_concurrently(
        spark,
        partial(
            restore_bronze,
            Extracts(spark, folder).bronze(),
            lake.bronze,
            compression="gzip",
        ),
        partial(
            jobs.publish_metrics, SilverTable(spark, lake.silver).read(), lake.gold
        ),
    )
    catalog = LakeCatalog(spark, lake, generate_unique_prefix())
    catalog.register()
    return catalog.summary()


def _run_full_pipeline(spark: SparkSession, folder: str) -> Lake:
    """Run the full pipeline on the queue and the card export, and return the new lake."""
    banks = Extracts(spark, folder).banks()
    lake = new_lake(spark, GZIPPED_JSON)
    with card_export(spark, folder) as export_path, queue_folder(
        spark, folder
    ) as queue_path:
        run = LakeRun(
            spark,
            queue_path,
            export_path,
            banks,
            lake,
            generate_unique_prefix(),
            multiline_export=True,
        )
        run.execute(new_run_id())
    return lake


def lake_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the queue and the card export, and return the bank performance table."""
    return (
        GoldTables(spark, _run_full_pipeline(spark, folder).gold)
        .read(metrics.BANK_PERFORMANCE)
        .drop(*_METADATA_COLUMNS)
    )


def lake_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline and return each source record's disposition. Raise if the layers do not reconcile."""
    extracts = Extracts(spark, folder)
    audit = audit_lake(
        extracts.queue(),
        extracts.cards(),
        extracts.banks(),
        _run_full_pipeline(spark, folder),
    )
    if mismatch := audit.disagreements.first():
        raise RuntimeError(
            f"the lake does not hold what follows from its sources, for instance: {mismatch}"
        )
    return audit.trail
