"""Registry of the reports that run on a lake's stored layers, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remitlake.models.segments import sender_segments
from remitlake.plans.bank_history import with_payment_totals, read_bank_history
from remitlake.reports import (
    business,
    consistency,
    estimates,
    fraud,
    network,
    quality,
    queue,
    traffic,
    velocity,
)
from remitlake.sources.bronze import read_bronze, read_lines
from remitlake.sources.gold import GoldTables
from remitlake.sources.layout import Lake
from remitlake.sources.silver import SilverTable
from remitlake.sources.tables import staged
from remitlake.sources.workspace import checkpoint_df
from remitlake.streaming.ingest import read_fraud_alerts
from remitlake.streaming.monitors import read_bank_failures


@dataclass(frozen=True)
class Layers:
    """Inputs available to reports. Each layer is loaded lazily on access."""

    spark: SparkSession
    lake: Lake
    banks: DataFrame
    categories: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The unparsed Bronze lines."""
        return read_lines(self.spark, self.lake.bronze)

    @property
    def bronze(self) -> DataFrame:
        """The parsed Bronze records, excluding corrupt ones."""
        return read_bronze(self.spark, self.lake.bronze)

    @property
    def silver(self) -> DataFrame:
        """The Silver table."""
        return SilverTable(self.spark, self.lake.silver).read()

    @property
    def gold(self) -> GoldTables:
        """The Gold metric tables."""
        return GoldTables(self.spark, self.lake.gold)

    @property
    def caught(self) -> DataFrame:
        """Fraud records excluded from Bronze during ingestion, plus imported alerts."""
        return read_fraud_alerts(self.spark, self.lake)

    @property
    def bank_failures(self) -> DataFrame:
        """Hourly payment and failure counts per bank, maintained by the streaming job."""
        return read_bank_failures(self.spark, self.lake)


def _silver_drift(lake: Layers) -> DataFrame:
    with staged(lake.bronze, "parsed-bronze") as bronze:
        return checkpoint_df(consistency.silver_drift(bronze, lake.silver))


REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "platform_totals": lambda lake: traffic.platform_totals(lake.bronze),
    "fraud_rate_by_bank": lambda lake: traffic.fraud_rate_by_bank(lake.bronze),
    "top_categories_by_gmv": lambda lake: traffic.top_categories(lake.bronze),
    "app_market_share": lambda lake: traffic.app_share(lake.bronze),
    "city_volume": lambda lake: traffic.city_volume(lake.bronze),
    "monthly_trend": lambda lake: traffic.monthly_trend(lake.bronze),
    "approx_heavy_accounts": lambda lake: estimates.heavy_hitter_accounts(lake.bronze),
    "bronze_schema_crawl": lambda lake: quality.crawl_schema(lake.lines),
    "bronze_quality_checks": lambda lake: quality.quality_checks(
        lake.bronze, lake.banks, lake.categories
    ),
    "bronze_duplicate_audit": lambda lake: quality.duplicate_audit(lake.bronze),
    "bronze_landing_delay": lambda lake: quality.landing_delay(lake.bronze),
    "unknown_bank_codes": lambda lake: quality.unknown_banks(lake.bronze, lake.banks),
    "dimension_mismatches": lambda lake: quality.dimension_mismatches(
        lake.silver, lake.banks, lake.categories
    ),
    "category_gmv_by_day": lambda lake: business.category_value_by_day(lake.silver),
    "failure_reasons_by_bank": lambda lake: business.failure_reasons(lake.silver),
    "hourly_traffic": lambda lake: business.hourly_traffic(lake.silver),
    "approx_unique_senders": lambda lake: estimates.monthly_senders(lake.silver),
    "approx_amount_quantiles": lambda lake: estimates.amount_quantiles(lake.silver),
    "velocity_backfill": lambda lake: velocity.backfill(lake.silver),
    "velocity_bursts": lambda lake: velocity.detect_bursts(lake.silver),
    "velocity_rule_backtest": lambda lake: velocity.backtest(lake.silver),
    "sender_risk_profile": lambda lake: velocity.sender_profiles(lake.silver),
    "sender_segments": lambda lake: sender_segments(lake.silver),
    "fraud_all_sources": lambda lake: fraud.exposure_by_bank(lake.silver, lake.caught),
    "risk_flag_outcomes": lambda lake: fraud.risk_tier_outcomes(lake.silver),
    "top_fraud_merchants": lambda lake: fraud.merchant_watch_list(lake.silver),
    "fraud_rings": lambda lake: network.fraud_rings(lake.silver),
    "fraud_risk_spread": lambda lake: network.propagate_risk(lake.silver),
    "gold_app_ranking": lambda lake: business.app_ranking(lake.gold),
    "gold_monthly_scorecard": lambda lake: business.monthly_scorecard(lake.gold),
    "bank_outages": lambda lake: queue.bank_outages(lake.bank_failures),
    "bank_history": lambda lake: with_payment_totals(
        read_bank_history(lake.spark, lake.lake.bank_history), lake.silver
    ),
    "silver_drift": _silver_drift,
    "gold_drift": lambda lake: consistency.gold_drift(lake.silver, lake.gold),
}
