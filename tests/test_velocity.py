"""Tests both velocity counting strategies, and the running totals used by one, against brute-force results."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from remitlake.operators.ranking import with_row_number
from remitlake.operators.running import with_running_totals
from remitlake.operators.velocity import (
    MAX_SLICE_ROWS,
    fraud_reason,
    with_velocity,
    with_window_counts,
)
from remitlake.rules import VelocityRule
from remitlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from tests.compare import sort_rows, get_query_plan, collect_sorted_rows
from tests.samples import NOON, create_df

PAYMENTS_SCHEMA = build_schema(
    id=LONG, sender_upi_id=STRING, at=TIMESTAMP, is_fraud=BOOLEAN
)


def create_payments_df(spark, *offsets_s: float):
    rows = [
        {"id": n, "sender_upi_id": "asha", "at": NOON + timedelta(seconds=s)}
        for n, s in enumerate(offsets_s)
    ]
    return create_df(spark, rows, PAYMENTS_SCHEMA)


def uses_range_partitioned_window(df) -> bool:
    return "windowspecdefinition(range" in get_query_plan(df)


def brute_force_count(payment: dict, payments: list[dict], window_s: int) -> int | None:
    if payment["sender_upi_id"] is None or payment["at"] is None:
        return None
    return sum(
        other["sender_upi_id"] == payment["sender_upi_id"]
        and other["at"] is not None
        and (other["at"], other["id"]) <= (payment["at"], payment["id"])
        and payment["at"] - other["at"] < timedelta(seconds=window_s)
        for other in payments
    )


@pytest.mark.parametrize(
    "max_slice_rows", [MAX_SLICE_ROWS, 10], ids=["in slices", "in ranges"]
)
def test_window_counts_match_brute_force(spark, max_slice_rows):
    rng = random.Random(11)
    base_times = [NOON, NOON.replace(year=1969, month=12, day=31, hour=23, minute=30)]
    payments = [
        {
            "id": payment_id,
            "sender_upi_id": rng.choice(["hot", "hot", "hot", "Hot", "", None]),
            "at": rng.choice(base_times)
            + timedelta(
                seconds=20 * rng.randrange(150), microseconds=rng.randrange(-1, 2)
            ),
        }
        for payment_id in rng.sample(range(5000), 700)
    ]
    payments += [
        {"id": -n, "sender_upi_id": "hot", "at": rng.choice([NOON, NOON, None])}
        for n in range(1, 300)
    ]
    windows = {"short": 60, "long": 300}
    counts_df = with_window_counts(
        create_df(spark, payments, PAYMENTS_SCHEMA),
        windows,
        F.col("at"),
        "id",
        max_slice_rows,
    )
    expected = [
        (
            p["id"],
            *(
                brute_force_count(p, payments, window_s)
                for window_s in windows.values()
            ),
        )
        for p in payments
    ]
    assert collect_sorted_rows(counts_df, "id", *windows) == sort_rows(expected)
    assert uses_range_partitioned_window(counts_df) == (max_slice_rows < MAX_SLICE_ROWS)


def test_hot_key_with_identical_timestamps_is_range_partitioned(spark):
    skewed_df = spark.range(40_000).select(
        "id", F.lit("hot").alias("sender_upi_id"), F.lit(NOON).alias("at")
    )
    counts_df = with_window_counts(
        skewed_df, {"seen": 300}, F.col("at"), "id", max_slice_rows=1_000
    )
    assert counts_df.filter(F.col("seen") != F.col("id") + 1).isEmpty()
    assert uses_range_partitioned_window(counts_df)


@pytest.mark.parametrize(
    ("seconds", "flagged"),
    [
        ((0, 75, 150, 225, 299.999999), [4]),
        ((0, 75, 150, 225, 300), []),
        ((0, 0, 0, 0, 0, 0), [4, 5]),
    ],
)
def test_window_lower_bound_is_exclusive(spark, seconds, flagged):
    velocity_df = with_velocity(create_payments_df(spark, *seconds), F.col("at"), "id")
    assert collect_sorted_rows(velocity_df.filter("is_velocity"), "id") == [
        (payment_id,) for payment_id in flagged
    ]


def test_velocity_reason_overrides_fraud_label_and_includes_window(spark):
    rule = VelocityRule(window_s=90, threshold=2)
    velocity_df = with_velocity(
        create_payments_df(spark, 0, 1).withColumn("is_fraud", F.lit(True)),
        F.col("at"),
        "id",
        rule,
    )
    reasons = collect_sorted_rows(velocity_df.select("id", fraud_reason(rule)))
    assert reasons == [
        (0, "Fraud flag set by simulator"),
        (1, "Velocity fraud: 2 in 1.5 mins"),
    ]


def test_velocity_rule_requires_positive_window():
    with pytest.raises(ValueError, match="positive"):
        VelocityRule(window_s=0)


def test_running_totals_and_row_numbers_follow_sort_order(spark):
    df = spark.range(1_000).select(
        F.col("id").alias("key"), (F.col("id") % 7 - 2).alias("value")
    )
    totals = list(accumulate(key % 7 - 2 for key in reversed(range(1_000))))
    result_df = with_running_totals(df, [F.desc("key")], ["value"]).select(
        "key", "running_value", "overall_value"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (999 - index, total, totals[-1]) for index, total in enumerate(totals)
    )
    assert (
        with_row_number(df, [F.desc("key")])
        .filter("place <> 1000 - key OR places <> 1000")
        .isEmpty()
    )
