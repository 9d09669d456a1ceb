"""The velocity rule: count each sender's payments within a trailing window.

A payment's count covers its sender's payments up to and including itself, ordered by timestamp and
then by a unique tie-breaker. The window has an exclusive lower bound and microsecond precision.

A sliding window frame per sender would send a hot sender to a single task and take quadratic time.
Instead, each sender's timeline is split into time slices that are counted independently in linear time.
If any slice is too large for a task, the counts are computed over evenly sized range partitions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.values import MICROS_PER_SECOND, first_match, is_true
from remitlake.operators.running import with_running_totals
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.sources.workspace import input_bytes

# Maximum number of payments per sender and slice to process in a single task.
MAX_SLICE_ROWS = 2_000_000

# Slice length in windows. About one in this many payments is replicated to the next slice.
_WINDOWS_PER_SLICE = 4

# Skip the skew check below this many input bytes per row of a full slice (32 MB): one task would read it all anyway.
_BYTES_PER_ROW = 16

# Number of hash buckets used to estimate slice sizes, which also caps the partial counts each task shuffles.
SLICE_BUCKETS = 16_384


def with_window_counts(
    payments: DataFrame,
    windows: Mapping[str, int],
    at: Column,
    tie_break: str,
    max_slice_rows: int = MAX_SLICE_ROWS,
    times: DataFrame | None = None,
) -> DataFrame:
    """Add a count column for each entry in `windows`, which maps column names to window lengths in seconds.

    Rows with a null timestamp `at` or `sender_upi_id` are kept, but get a null count and are not counted. If
    `payments` is expensive to compute, pass `times`, a single-column DataFrame with a superset of its timestamps.
    `payments` is then evaluated only once, unless a slice exceeds the row limit across all senders combined.
    """
    spans = {name: seconds * MICROS_PER_SECOND for name, seconds in windows.items()}
    slice_span = _WINDOWS_PER_SLICE * max(spans.values())
    keys = {"sender_upi_id": F.col("sender"), tie_break: F.col("tie")}
    events = payments.select(
        F.col("sender_upi_id").alias("sender"),
        F.when(F.col("sender_upi_id").isNotNull(), F.unix_micros(at)).alias("micros"),
        F.col(tie_break).alias("tie"),
        F.struct(*[name for name in payments.columns if name not in keys]).alias(
            "payment"
        ),
    )

    is_skewed = False
    if input_bytes(payments) > max_slice_rows * _BYTES_PER_ROW:
        timestamps = (
            None
            if times is None
            else times.select(F.unix_micros(times[0]).alias("micros"))
        )
        needs_sender_check = timestamps is None or _may_be_skewed(
            timestamps, slice_span, max_slice_rows
        )
        is_skewed = needs_sender_check and _may_be_skewed(
            events, slice_span, max_slice_rows, "sender"
        )

    counted = (
        _count_in_ranges(events, spans)
        if is_skewed
        else _count_in_slices(events, spans, slice_span)
    )
    counts = [
        F.when(F.col("micros").isNotNull(), F.col(name)).cast("bigint").alias(name)
        for name in spans
    ]
    columns = [
        keys.get(name, F.col("payment")[name]).alias(name) for name in payments.columns
    ]
    return counted.select(*columns, *counts)


def _slice_start(micros: Column, slice_span: int) -> Column:
    return micros - F.pmod(micros, F.lit(slice_span))


def _may_be_skewed(
    events: DataFrame, slice_span: int, max_rows: int, *keys: str
) -> bool:
    """Check if a slice may exceed `max_rows` events with the same `keys`. Bucketing only causes false positives."""
    bucket = F.pmod(
        F.xxhash64(*keys, _slice_start(F.col("micros"), slice_span)),
        F.lit(SLICE_BUCKETS),
    )
    return (
        not events.filter("micros IS NOT NULL")
        .groupBy(bucket)
        .count()
        .filter(F.col("count") > max_rows)
        .isEmpty()
    )


def _count_in_slices(
    events: DataFrame, spans: Mapping[str, int], slice_span: int
) -> DataFrame:
    """Count per sender and time slice, replicating payments near the end of a slice to the next one.

    A replica precedes all payments in that slice, so it needs only its sender and timestamp.
    """
    micros = F.col("micros")
    slice_start = F.coalesce(_slice_start(micros, slice_span), F.xxhash64("tie"))
    overlaps_next = micros + max(spans.values()) > slice_start + slice_span
    slices = F.when(
        overlaps_next, F.array(slice_start, slice_start + slice_span)
    ).otherwise(F.array(slice_start))
    exploded = events.select("*", F.posexplode(slices).alias("is_visit", "slice"))
    pruned = exploded.withColumns(
        {
            name: F.when(F.col("is_visit") == 0, F.col(name))
            for name in ("tie", "payment")
        }
    )

    slice_window = Window.partitionBy("sender", "slice")
    ranked = pruned.withColumn(
        "place", F.row_number().over(slice_window.orderBy("micros", "tie"))
    )

    def count_expired(span: int) -> Column:
        return F.count("*").over(
            slice_window.orderBy("micros").rangeBetween(
                Window.unboundedPreceding, -span
            )
        )

    counts = {
        name: F.col("place") - count_expired(span) for name, span in spans.items()
    }
    return ranked.withColumns(counts).filter(F.col("is_visit") == 0)


def _count_in_ranges(events: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Count using a global running total of deltas: +1 when a payment enters a window and -1 when it expires.

    Each sender's deltas sum to 0, so the total needs no reset between senders and can be partitioned
    anywhere, even between rows with the same timestamp.
    """

    def make_delta(offset: int, changes: Mapping[str, int]) -> Column:
        values = [F.lit(changes.get(name, 0)).alias(name) for name in spans]
        return F.struct(
            (F.col("micros") + offset).alias("moment"),
            F.lit(offset == 0).alias("is_arrival"),
            *values,
        )

    deltas = [
        make_delta(0, dict.fromkeys(spans, 1)),
        *(make_delta(span, {name: -1}) for name, span in spans.items()),
    ]
    exploded = events.select("*", F.inline(F.array(*deltas)))
    pruned = exploded.withColumn(
        "payment", F.when(F.col("is_arrival"), F.col("payment"))
    )
    totals = with_running_totals(
        pruned, ["sender", "moment", "is_arrival", "tie"], list(spans)
    )
    counts = [F.col(f"running_{name}").alias(name) for name in spans]
    return totals.filter("is_arrival").select(*events.columns, *counts)


def with_velocity(
    payments: DataFrame,
    at: Column,
    tie_break: str,
    rule: VelocityRule = VELOCITY_RULE,
    times: DataFrame | None = None,
) -> DataFrame:
    """Add `velocity_count` for the window in `rule`, and the non-null `is_velocity` flag."""
    counted = with_window_counts(
        payments, {"velocity_count": rule.window_s}, at, tie_break, times=times
    )
    return counted.withColumn(
        "is_velocity", is_true(F.col("velocity_count") >= rule.threshold)
    )


def fraud_reason(rule: VelocityRule = VELOCITY_RULE) -> Column:
    """Return the fraud reason for a row from `with_velocity`, or null. Velocity takes precedence over the label."""
    return first_match(
        (F.col("is_velocity"), F.format_string(rule.reason_format, "velocity_count")),
        (F.col("is_fraud"), rules.LABELLED_FRAUD_REASON),
    )
