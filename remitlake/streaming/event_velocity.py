"""Event-time velocity rule, robust to redelivery and out-of-order arrival.

A payment is on time if its event time is within a tolerance of its arrival time. Once the watermark
(`horizon`: the latest arrival time minus that tolerance) passes a payment, no new arrival can change
its count, so it is finalized. Newer payments are published with provisional counts in a partition that
every batch overwrites. State retains only those payments and one preceding window; older rows are evicted.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake import rules
from remitlake.functions.values import MICROS_PER_SECOND, first_match
from remitlake.operators.velocity import with_velocity
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.layout import Lake
from remitlake.streaming import runtime
from remitlake.streaming.payments import start_deduplicated_payment_stream

_PAYMENT_SCHEMA = build_schema(
    transaction_id=STRING, sender_upi_id=STRING, event_ts=TIMESTAMP, timing=STRING
)
VELOCITY_SCHEMA = build_schema(
    _PAYMENT_SCHEMA, velocity_count=LONG, is_velocity=BOOLEAN
)
_STATE_SCHEMA = build_schema(_PAYMENT_SCHEMA, horizon=LONG)
_TOLERANCE_MICROS = rules.ON_TIME_TOLERANCE_S * MICROS_PER_SECOND


def classify_timing() -> Column:
    """Classify a payment as `untimed`, `late`, `early` or `on_time` by comparing event and arrival times."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return first_match(
        (delay.isNull(), "untimed"),
        (delay > _TOLERANCE_MICROS, "late"),
        (delay < -_TOLERANCE_MICROS, "early"),
        otherwise="on_time",
    )


def start_event_velocity(
    deliveries: DataFrame,
    banks: DataFrame,
    lake: Lake,
    rule: VelocityRule = VELOCITY_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start computing velocity counts for on-time payments. Late, early and untimed ones go to a separate table."""
    job = _EventVelocity(deliveries.sparkSession, lake, rule)
    state_path = lake.state("event_velocity")
    return start_deduplicated_payment_stream(
        deliveries,
        banks,
        ["sender_upi_id", "event_ts"],
        job.handle,
        state_path,
        interval,
    )


@dataclass(frozen=True)
class _EventVelocity:
    spark: SparkSession
    lake: Lake
    rule: VelocityRule

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        state_path = self.lake.state("event_velocity")
        classified_df = batch_df.withColumn("timing", classify_timing())
        incoming_df = runtime.WorkingCopy(self.spark, f"{state_path}/arrived").store(
            classified_df, batch_id
        )
        velocity_df = self._count(
            incoming_df,
            runtime.WorkingCopy(self.spark, f"{state_path}/counted"),
            batch_id,
        )

        pending_df = velocity_df.filter(~F.col("was_settled"))
        finalized_df, open_df = (
            pending_df.filter(cond).select(VELOCITY_SCHEMA.names)
            for cond in (_is_finalized(), ~_is_finalized())
        )
        off_time_df = incoming_df.filter(F.col("timing") != "on_time")
        run_concurrently(
            self.spark,
            partial(
                runtime.write_batch,
                off_time_df,
                self.lake.table("off_time_payments"),
                batch_id,
            ),
            partial(
                tables.overwrite,
                finalized_df,
                f"{self.lake.table('event_velocity')}/part=settled-{batch_id}",
            ),
            partial(
                tables.overwrite,
                open_df,
                f"{self.lake.table('event_velocity')}/part=open",
            ),
        )

    def _count(
        self, incoming_df: DataFrame, state: runtime.WorkingCopy, batch_id: int
    ) -> DataFrame:
        """Compute velocity counts over new on-time payments and retained state, and store them with the new watermark."""
        within_retention = (
            F.unix_micros("event_ts")
            > F.col("horizon") - self.rule.window_s * MICROS_PER_SECOND
        )
        retained_df = state.before(batch_id, _STATE_SCHEMA, self.spark).filter(
            within_retention
        )
        new_df = incoming_df.select(
            *_PAYMENT_SCHEMA.names,
            (F.unix_micros("received_at") - _TOLERANCE_MICROS).alias("horizon"),
        )
        combined_df = retained_df.withColumn(
            "was_settled", _is_finalized()
        ).unionByName(new_df.withColumn("was_settled", F.lit(False)))
        on_time_df = combined_df.filter(F.col("timing") == "on_time").drop("horizon")
        velocity_df = with_velocity(
            on_time_df, F.col("event_ts"), "transaction_id", self.rule
        )
        return state.store(
            velocity_df.withColumn(
                "horizon", combined_df.agg(F.max("horizon")).scalar()
            ),
            batch_id,
        )


def _is_finalized() -> Column:
    return F.unix_micros("event_ts") < F.col("horizon")


def read_event_velocity(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all processed payments with their timing. Only on-time payments have a velocity count."""
    on_time_df = tables.read_table_or_empty(
        spark, lake.table("event_velocity"), VELOCITY_SCHEMA
    )
    off_time_df = tables.read_table_or_empty(
        spark, lake.table("off_time_payments"), _PAYMENT_SCHEMA
    )
    return on_time_df.unionByName(
        off_time_df.withColumn("is_velocity", F.lit(False)), allowMissingColumns=True
    )
