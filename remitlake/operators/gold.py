"""The five Gold metrics computed from Silver. Failed payments are included, and null keys form their own group.

Each metric is computed in two stages: payments are pre-aggregated into additive subtotals, which are then
rolled up into the metric's columns. This lets several metrics share the subtotals from a single scan.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from remitlake.functions.exact import ExactSum, rounded_percent
from remitlake.functions.measures import amount_if, failed_count, fraud_count, row_count
from remitlake.schemas import DOUBLE, LONG, SILVER, STRING, TIMESTAMP, build_schema

MONTH_KEYS = ("partition_year", "partition_month")


def _compute_subtotals(silver: DataFrame, grain: Iterable[str]) -> DataFrame:
    return silver.groupBy(*grain).agg(
        row_count().alias("rows"),
        fraud_count().alias("frauds"),
        failed_count().alias("failures"),
        *ExactSum.of(F.col("amount")).subtotal("amount"),
        *ExactSum.of(amount_if(F.col("is_fraud"))).subtotal("fraud_amount"),
        *ExactSum.of(F.col("fraud_score")).subtotal("score"),
    )


# Maps each Gold measure to its data type and its aggregate expression over the subtotals.
_MEASURES: dict[str, tuple[DataType, Callable[[], Column]]] = {
    "rows": (LONG, lambda: F.sum("rows")),
    "amount": (DOUBLE, lambda: ExactSum.of_subtotals("amount").total()),
    "mean amount": (DOUBLE, lambda: ExactSum.of_subtotals("amount").mean()),
    "mean score": (DOUBLE, lambda: ExactSum.of_subtotals("score").mean(places=4)),
    "frauds": (LONG, lambda: F.sum("frauds")),
    "fraud amount": (DOUBLE, lambda: ExactSum.of_subtotals("fraud_amount").total()),
    "fraud rate": (DOUBLE, lambda: rounded_percent(F.sum("frauds"), F.sum("rows"))),
    "failures": (LONG, lambda: F.sum("failures")),
    "failure rate": (DOUBLE, lambda: rounded_percent(F.sum("failures"), F.sum("rows"))),
    "senders": (LONG, lambda: F.count("sender_upi_id")),
}


@dataclass(frozen=True)
class Metric:
    """A Gold table definition: its grouping keys and a mapping from output columns to measures."""

    name: str
    keys: tuple[str, ...]
    measures: dict[str, str]
    frauds_only: bool = False

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        key_types = {key: SILVER[key].dataType for key in self.keys}
        measure_types = {
            column: _MEASURES[measure][0] for column, measure in self.measures.items()
        }
        return build_schema(
            **key_types, **measure_types, metric_type=STRING, created_at=TIMESTAMP
        )

    @property
    def is_additive(self) -> bool:
        """Whether the metric rolls up from any finer grain. Distinct sender counts need one subtotal per sender."""
        return "senders" not in self.measures.values()

    def column_of(self, measure: str) -> str:
        """Return the name of the output column for `measure`."""
        return next(
            column
            for column, column_measure in self.measures.items()
            if column_measure == measure
        )

    def input_rows(self, df: DataFrame) -> DataFrame:
        """Filter payments or shared subtotals to the rows this metric covers."""
        return df.filter("is_fraud") if self.frauds_only else df

    def compute(self, silver: DataFrame) -> DataFrame:
        """Compute the metric from Silver, adding the metric name and run timestamp to each row."""
        grain = self.keys if self.is_additive else (*self.keys, "sender_upi_id")
        return self._finish(_compute_subtotals(self.input_rows(silver), grain))

    def roll_up(self, subtotals: DataFrame, silver: DataFrame) -> DataFrame:
        """Roll up the output of `shared_subtotals` if the metric is additive; otherwise compute it from `silver`."""
        return (
            self._finish(self.input_rows(subtotals))
            if self.is_additive
            else self.compute(silver)
        )

    def _finish(self, subtotals: DataFrame) -> DataFrame:
        agg_exprs = [
            _MEASURES[measure][1]().alias(column)
            for column, measure in self.measures.items()
        ]
        aggregated = subtotals.groupBy(*self.keys).agg(*agg_exprs)
        return aggregated.withColumns(
            {"metric_type": F.lit(self.name), "created_at": F.current_timestamp()}
        )


# Aggregated monthly despite the name, which dashboards depend on.
DAILY_GMV = Metric(
    "daily_gmv",
    keys=("merchant_category_name", *MONTH_KEYS),
    measures={
        "total_transactions": "rows",
        "total_gmv_inr": "amount",
        "avg_transaction_amount": "mean amount",
        "fraud_count": "frauds",
        "fraud_amount_inr": "fraud amount",
    },
)

BANK_PERFORMANCE = Metric(
    "bank_performance",
    keys=("sender_bank_code", *MONTH_KEYS),
    measures={
        "total_transactions": "rows",
        "total_volume_inr": "amount",
        "avg_amount": "mean amount",
        "failed_count": "failures",
        "failure_rate_pct": "failure rate",
        "fraud_count": "frauds",
        "fraud_rate_pct": "fraud rate",
    },
)

FRAUD_SUMMARY = Metric(
    "fraud_summary",
    keys=("city", "merchant_category_name", "upi_app"),
    measures={
        "fraud_count": "rows",
        "total_fraud_amount_inr": "amount",
        "avg_fraud_amount": "mean amount",
        "avg_fraud_score": "mean score",
    },
    frauds_only=True,
)

UPI_MARKET_SHARE = Metric(
    "upi_market_share",
    keys=("upi_app", *MONTH_KEYS),
    measures={
        "total_transactions": "rows",
        "total_value_inr": "amount",
        "fraud_count": "frauds",
        "avg_fraud_score": "mean score",
        "unique_senders": "senders",
    },
)

# Grouped by calendar month, so the same month in different years is aggregated together.
AMOUNT_DISTRIBUTION = Metric(
    "amount_distribution",
    keys=("amount_bucket", "merchant_category_name", "partition_month"),
    measures={
        "transaction_count": "rows",
        "total_amount_inr": "amount",
        "avg_amount": "mean amount",
        "fraud_count": "frauds",
        "avg_fraud_score": "mean score",
    },
)

METRICS = (
    DAILY_GMV,
    BANK_PERFORMANCE,
    FRAUD_SUMMARY,
    UPI_MARKET_SHARE,
    AMOUNT_DISTRIBUTION,
)


def shared_subtotals(silver: DataFrame) -> DataFrame:
    """Pre-aggregate Silver at a grain fine enough for every additive metric.

    The row count depends on the cardinality of banks, categories, apps and months, not on payment
    volume. Only fraud is reported by city, so only fraud rows are grouped by it.
    """
    grain = dict.fromkeys(
        key for metric in METRICS if metric.is_additive for key in metric.keys
    )
    return _compute_subtotals(
        silver.withColumn("city", F.when(F.col("is_fraud"), F.col("city"))),
        [*grain, "is_fraud"],
    )
